-- Customers, orders and revenue per customer country of the customer dimension.
SELECT c.country,
       COUNT(DISTINCT f.customer_id) AS customers,
       COUNT(f.order_id) AS total_orders,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM stored_facts AS f
LEFT JOIN known_customers AS c ON f.customer_id = c.customer_id
GROUP BY c.country
