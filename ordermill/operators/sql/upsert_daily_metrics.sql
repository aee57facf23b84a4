-- Daily metrics over the stored facts plus the new fact batch from staging.
WITH s AS (
SELECT order_id, customer_id, product_id, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date, quantity, price,
       CAST(price * quantity AS DECIMAL(12,2)) AS total_amount, payment_method
FROM staged_orders
), allf AS (
    SELECT order_id, order_date, total_amount FROM stored_facts
    UNION ALL
    SELECT order_id, order_date, total_amount FROM s
    WHERE s.order_id IS NULL OR s.order_id NOT IN (SELECT order_id FROM stored_facts WHERE order_id IS NOT NULL)
)
SELECT order_date AS metric_date, COUNT(order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(SIGN(SUM(total_amount)) * ((2 * ABS(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(total_amount)) // (2 * COUNT(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM allf GROUP BY order_date
