-- Weekend versus weekday sales through the date dimension.
WITH g AS (
    SELECT d.is_weekend, COUNT(DISTINCT f.order_date) AS days, COUNT(f.order_id) AS total_orders,
           CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS revenue
    FROM stored_facts AS f JOIN known_dates AS d ON f.order_date = d.date_key
    GROUP BY d.is_weekend
)
SELECT is_weekend, days, total_orders, revenue, CASE WHEN days > 0 THEN CAST(CAST(SIGN(revenue) * ((2 * ABS(CAST(revenue * 100 AS HUGEINT)) + days) // (2 * days)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(22,2)) END AS avg_daily_revenue
FROM g
