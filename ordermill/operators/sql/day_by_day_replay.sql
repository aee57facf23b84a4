-- Products added by loading staging one day at a time: first day and that day's mean price.
WITH firsts AS (
    SELECT product_id, MIN(date) AS first_batch_date FROM staged_orders WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT s.product_id, f.first_batch_date, CAST(CAST(SIGN(SUM(s.price)) * ((2 * ABS(CAST(SUM(s.price) * 100 AS HUGEINT)) + COUNT(s.price)) // (2 * COUNT(s.price))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_price
FROM staged_orders AS s JOIN firsts AS f ON s.product_id = f.product_id AND s.date = f.first_batch_date
WHERE s.product_id NOT IN (SELECT product_id FROM known_products)
GROUP BY s.product_id, f.first_batch_date
