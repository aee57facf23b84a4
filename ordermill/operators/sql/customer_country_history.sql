-- Per customer and country: landed rows and first and last landing day.
SELECT customer_id, country, COUNT(*) AS orders, MIN(date) AS first_day, MAX(date) AS last_day
FROM landed_orders
WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id, country
