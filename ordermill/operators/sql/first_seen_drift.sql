-- Customers whose first-seen date differs from their earliest dated fact.
SELECT f.customer_id, c.first_seen_date, f.first_fact_date,
       CAST(f.first_fact_date - c.first_seen_date AS INTEGER) AS days_diff
FROM (SELECT customer_id, MIN(order_date) AS first_fact_date
      FROM stored_facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) AS f
JOIN known_customers AS c ON f.customer_id = c.customer_id
WHERE c.first_seen_date IS NOT NULL AND f.first_fact_date <> c.first_seen_date
