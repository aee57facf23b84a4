-- Daily orders and revenue by order date over rows landed at most 7 days late.
SELECT order_date, COUNT(order_id) AS total_orders,
       CAST(SUM(CAST(price AS DECIMAL(10,2)) * quantity) AS DECIMAL(38,2)) AS revenue
FROM (SELECT *, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date FROM landed_orders) AS t
WHERE order_date IS NOT NULL AND date - order_date <= 7
GROUP BY order_date
