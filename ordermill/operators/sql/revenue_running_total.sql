-- Cumulative revenue per dated day, a day without revenue adding 0.
SELECT metric_date, revenue,
       CAST(SUM(COALESCE(revenue, 0)) OVER (ORDER BY metric_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM (
SELECT order_date AS metric_date,
       COUNT(order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(SIGN(SUM(total_amount)) * ((2 * ABS(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(total_amount)) // (2 * COUNT(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM stored_facts
GROUP BY order_date
) AS daily
WHERE metric_date IS NOT NULL
