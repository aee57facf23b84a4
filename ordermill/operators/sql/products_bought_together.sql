WITH orders AS (
  SELECT DISTINCT customer_id, product_id, order_timestamp FROM landed_orders WHERE customer_id IS NOT NULL
), timed AS (
  SELECT *, TRY_CAST(replace(left(order_timestamp, 19), 'T', ' ') AS TIMESTAMP) AS placed FROM orders
  WHERE regexp_full_match(left(order_timestamp, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
), marked AS (
  SELECT *, coalesce(placed > lag(placed) OVER (PARTITION BY customer_id ORDER BY placed) + INTERVAL 30 MINUTE, false) AS opens FROM timed WHERE placed IS NOT NULL
), numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY placed) AS basket FROM marked
), items AS (
  SELECT DISTINCT customer_id, basket, product_id FROM numbered WHERE product_id IS NOT NULL
), single AS (
  SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.customer_id) AS customers, count(*) AS baskets
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.basket = b.basket AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(DISTINCT a.customer_id) >= 2
)
SELECT product_a, product_b, customers, baskets,
  CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, basket FROM items)) / a.n / b.n AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
