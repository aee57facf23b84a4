-- Unseen staged products with their unweighted mean batch price.
SELECT product_id, CAST(CAST(SIGN(SUM(price)) * ((2 * ABS(CAST(SUM(price) * 100 AS HUGEINT)) + COUNT(price)) // (2 * COUNT(price))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_price
FROM staged_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM known_products)
GROUP BY product_id
