-- Monthly orders, revenue and mean order value through the date dimension.
SELECT d.year, d.month, d.quarter,
       COUNT(f.order_id) AS total_orders,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(SIGN(SUM(f.total_amount)) * ((2 * ABS(CAST(SUM(f.total_amount) * 100 AS HUGEINT)) + COUNT(f.total_amount)) // (2 * COUNT(f.total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM stored_facts AS f
JOIN known_dates AS d ON f.order_date = d.date_key
GROUP BY d.year, d.month, d.quarter
