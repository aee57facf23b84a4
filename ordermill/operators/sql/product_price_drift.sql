-- Products whose dimension price differs from their mean fact price.
WITH o AS (
    SELECT product_id, CAST(CAST(SIGN(SUM(price)) * ((2 * ABS(CAST(SUM(price) * 100 AS HUGEINT)) + COUNT(price)) // (2 * COUNT(price))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS observed_avg_price
    FROM stored_facts WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id
)
SELECT o.product_id, p.avg_price AS dim_avg_price, o.observed_avg_price,
       CAST(o.observed_avg_price - p.avg_price AS DECIMAL(11,2)) AS diff
FROM o JOIN known_products AS p ON o.product_id = p.product_id
WHERE p.avg_price IS NOT NULL AND o.observed_avg_price <> p.avg_price
