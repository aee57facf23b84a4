-- Customers whose last dated order is more than 60 days before 2025-06-30.
SELECT customer_id, MAX(order_date) AS last_order_date,
       CAST(DATE '2025-06-30' - MAX(order_date) AS INTEGER) AS days_since
FROM stored_facts
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
HAVING DATE '2025-06-30' - MAX(order_date) > 60
