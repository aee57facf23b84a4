-- Customers whose landed orders carry more than one country.
SELECT customer_id, COUNT(DISTINCT country) AS countries, COUNT(*) AS orders
FROM landed_orders
WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id
HAVING COUNT(DISTINCT country) > 1
