-- The 20 products with the highest revenue (NULL revenue last, ties by product id, NULL last).
SELECT product_id,
       COUNT(order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(SIGN(SUM(total_amount)) * ((2 * ABS(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(total_amount)) // (2 * COUNT(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM stored_facts
GROUP BY product_id
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 20
