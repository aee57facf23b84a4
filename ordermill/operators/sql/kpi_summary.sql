-- Headline figures over the daily metrics table.
WITH daily AS (
SELECT order_date AS metric_date,
       COUNT(order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(SIGN(SUM(total_amount)) * ((2 * ABS(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(total_amount)) // (2 * COUNT(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM stored_facts
GROUP BY order_date
), totals AS (
    SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(22,2)) AS total_revenue,
           CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
           CAST(CAST(SIGN(SUM(avg_order_value)) * ((2 * ABS(CAST(SUM(avg_order_value) * 100 AS HUGEINT)) + COUNT(avg_order_value)) // (2 * COUNT(avg_order_value))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
           COUNT(*) AS days
    FROM daily
)
SELECT total_revenue, total_orders, avg_order_value,
       CASE WHEN total_orders > 0 THEN CAST(CAST(SIGN(total_revenue) * ((2 * ABS(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) END AS weighted_avg_order_value,
       days
FROM totals
