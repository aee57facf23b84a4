WITH orders AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(left(order_timestamp, 10), '\d{4}-\d\d-\d\d') THEN left(order_timestamp, 10) END AS DATE) AS order_date,
    upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS code
  FROM staged_orders
), ordered AS (
  SELECT customer_id, order_date AS day, code FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_timestamp DESC, order_id DESC NULLS LAST, code DESC) = 1
), days AS (
  SELECT * FROM ordered UNION ALL
  SELECT customer_id, first_seen_date, upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) FROM known_customers k
  WHERE country IS NOT NULL AND first_seen_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ordered o WHERE o.customer_id = k.customer_id AND o.day = k.first_seen_date)
), changes AS (
  SELECT * FROM days QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT order_id, o.customer_id, order_date, CAST(price * quantity AS DECIMAL(12, 2)) AS total_amount, c.code AS known_country, c.day AS known_since
FROM orders o ASOF LEFT JOIN changes c ON o.customer_id = c.customer_id AND o.order_date >= c.day
