-- Orders, distinct customers, revenue and mean order value per order month and payment method.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, payment_method,
       COUNT(order_id) AS total_orders,
       COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(SIGN(SUM(total_amount)) * ((2 * ABS(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(total_amount)) // (2 * COUNT(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM stored_facts
WHERE order_date IS NOT NULL
GROUP BY 1, 2
