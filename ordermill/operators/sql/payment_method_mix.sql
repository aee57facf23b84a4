-- Orders, revenue and revenue share per payment method.
WITH g AS (
    SELECT payment_method, COUNT(order_id) AS total_orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
    FROM stored_facts GROUP BY payment_method
), t AS (SELECT SUM(total_amount) AS total FROM stored_facts)
SELECT payment_method, total_orders, revenue,
       CASE WHEN t.total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS revenue_share
FROM g, t
