-- Unseen staged customers with the country and date of their first order.
WITH s AS (
    SELECT customer_id, country, order_timestamp, order_id, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date FROM staged_orders WHERE customer_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY order_date ASC NULLS LAST, order_timestamp ASC NULLS LAST, order_id ASC NULLS LAST, country ASC NULLS LAST) AS rn
    FROM s
)
SELECT customer_id, country, order_date AS first_seen_date
FROM ranked
WHERE rn = 1 AND customer_id NOT IN (SELECT customer_id FROM known_customers)
