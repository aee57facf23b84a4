WITH orders AS (
  SELECT DISTINCT order_id, customer_id, product_id, order_timestamp, price, quantity, payment_method, country
  FROM landed_orders WHERE customer_id IS NOT NULL
), timed AS (
  SELECT *, TRY_CAST(replace(left(order_timestamp, 19), 'T', ' ') AS TIMESTAMP) AS placed FROM orders
  WHERE regexp_full_match(left(order_timestamp, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
), marked AS (
  SELECT *, coalesce(placed > lag(placed) OVER (PARTITION BY customer_id ORDER BY placed) + INTERVAL 30 MINUTE, false) AS opens FROM timed WHERE placed IS NOT NULL
), numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY placed) AS basket FROM marked
)
SELECT customer_id, min(placed) AS basket_start, max(placed) AS basket_end, count(*) AS orders, count(DISTINCT product_id) AS products,
  CAST(sum(CAST(price AS DECIMAL(15, 2)) * quantity) AS DECIMAL(38, 2)) AS amount
FROM numbered GROUP BY customer_id, basket
