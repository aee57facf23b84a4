-- Per product and landing month: priced rows and mean, lowest and highest unit price.
SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month_start, COUNT(*) AS priced_rows,
       CAST(CAST(SIGN(SUM(CAST(price AS DECIMAL(10,2)))) * ((2 * ABS(CAST(SUM(CAST(price AS DECIMAL(10,2))) * 100 AS HUGEINT)) + COUNT(CAST(price AS DECIMAL(10,2)))) // (2 * COUNT(CAST(price AS DECIMAL(10,2))))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       MIN(CAST(price AS DECIMAL(10,2))) AS min_price,
       MAX(CAST(price AS DECIMAL(10,2))) AS max_price
FROM landed_orders
WHERE product_id IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
