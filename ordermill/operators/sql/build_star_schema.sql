-- Rows the star build appends to each table.
WITH s AS (
SELECT order_id, customer_id, product_id, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date, quantity, price,
       CAST(price * quantity AS DECIMAL(12,2)) AS total_amount, payment_method
FROM staged_orders
)
SELECT 'dim_customer' AS table_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS rows_added
FROM staged_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known_customers)
UNION ALL
SELECT 'dim_product', CAST(COUNT(DISTINCT product_id) AS BIGINT)
FROM staged_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM known_products)
UNION ALL
SELECT 'dim_date', CAST(COUNT(DISTINCT order_date) AS BIGINT)
FROM s WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date_key FROM known_dates)
UNION ALL
SELECT 'fact_orders', CAST(COUNT(*) AS BIGINT)
FROM s WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM stored_facts WHERE order_id IS NOT NULL)
