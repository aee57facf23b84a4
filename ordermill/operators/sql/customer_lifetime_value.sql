-- Per customer: orders, spend, mean spend, first and last order date, repeat or one-time.
SELECT customer_id,
       COUNT(order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS lifetime_value,
       CAST(CAST(SIGN(SUM(total_amount)) * ((2 * ABS(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(total_amount)) // (2 * COUNT(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date,
       CASE WHEN COUNT(order_id) > 1 THEN 'repeat' ELSE 'one-time' END AS customer_type
FROM stored_facts
GROUP BY customer_id
