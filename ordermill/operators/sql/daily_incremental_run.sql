-- The fact table after the daily run: stored facts plus staging's new facts after the lake load.
WITH staging AS (
    SELECT * FROM staged_orders
    UNION ALL
    SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10,2)) AS price, CAST(quantity AS INTEGER) AS quantity, payment_method, country, date FROM landed_orders WHERE date > (SELECT MAX(date) FROM staged_orders)
), s AS (
    SELECT order_id, customer_id, product_id, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date, quantity, price,
           CAST(price * quantity AS DECIMAL(12,2)) AS total_amount, payment_method
    FROM staging
)
SELECT * FROM stored_facts
UNION ALL
SELECT * FROM s
WHERE s.order_id IS NULL OR s.order_id NOT IN (SELECT order_id FROM stored_facts WHERE order_id IS NOT NULL)
