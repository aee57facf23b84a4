WITH orders AS (
  SELECT DISTINCT lower(order_id) AS order_id, customer_id, product_id, TRY_CAST(replace(left(order_timestamp, 19), 'T', ' ') AS TIMESTAMP) AS placed
  FROM landed_orders WHERE regexp_full_match(left(order_timestamp, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
)
SELECT a.customer_id, a.product_id, a.order_id AS first_order_id, a.placed AS first_time, b.order_id AS second_order_id, b.placed AS second_time
FROM orders a JOIN orders b ON a.customer_id = b.customer_id AND a.product_id = b.product_id AND a.order_id <> b.order_id
  AND b.placed <= a.placed + INTERVAL 2 MINUTE AND (b.placed > a.placed OR b.placed = a.placed AND b.order_id > a.order_id)
