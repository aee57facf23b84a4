WITH dated AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(left(order_timestamp, 10), '\d{4}-\d\d-\d\d') THEN left(order_timestamp, 10) END AS DATE) AS order_date
  FROM landed_orders l WHERE NOT EXISTS (SELECT 1 FROM stored_facts f WHERE f.order_id = l.order_id)
), orders AS (
  SELECT price, quantity, date_trunc('month', order_date) AS order_month, date_trunc('month', min(date) - 1) AS open_month
  FROM dated WHERE order_date IS NOT NULL
  GROUP BY order_id, customer_id, product_id, order_timestamp, price, quantity, payment_method, country, order_date
)
SELECT CAST(greatest(order_month, open_month) AS DATE) AS booked_month, CAST(order_month AS DATE) AS order_month, count(*) AS orders,
  CAST(coalesce(sum(CAST(price AS DECIMAL(15, 2)) * quantity), 0) AS DECIMAL(38, 2)) AS revenue
FROM orders GROUP BY ALL
