-- The 10 products with the highest revenue.
SELECT product_id, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM stored_facts
GROUP BY product_id
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 10
