-- Customers with more than one fact row.
SELECT customer_id, COUNT(*) AS orders
FROM stored_facts
GROUP BY customer_id
HAVING COUNT(*) > 1
