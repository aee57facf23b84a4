-- Landed rows whose order date differs from their landing day.
SELECT order_id, date, order_date, CAST(date - order_date AS INTEGER) AS lag_days
FROM (SELECT order_id, date, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date FROM landed_orders) AS t
WHERE order_date IS NOT NULL AND order_date <> date
