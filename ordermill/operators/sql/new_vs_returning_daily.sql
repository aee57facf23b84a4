-- Per day: orders of new, returning and unknown customers.
SELECT f.order_date AS metric_date,
       COUNT(*) FILTER (WHERE c.first_seen_date = f.order_date) AS new_orders,
       COUNT(*) FILTER (WHERE c.first_seen_date < f.order_date) AS returning_orders,
       COUNT(*) FILTER (WHERE c.first_seen_date IS NULL OR c.first_seen_date > f.order_date) AS unknown_orders
FROM stored_facts AS f
LEFT JOIN known_customers AS c ON f.customer_id = c.customer_id
WHERE f.order_date IS NOT NULL AND f.order_id IS NOT NULL
GROUP BY f.order_date
