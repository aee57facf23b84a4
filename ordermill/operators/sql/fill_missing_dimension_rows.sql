WITH staged AS (
  SELECT customer_id, country,
    TRY_CAST(CASE WHEN regexp_full_match(left(order_timestamp, 10), '\d{4}-\d\d-\d\d') THEN left(order_timestamp, 10) END AS DATE) AS order_date,
    order_timestamp, order_id
  FROM staged_orders
), firsts AS (
  SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_timestamp NULLS LAST, order_id NULLS LAST, country NULLS LAST) = 1
), customers AS (
  SELECT customer_id, min(order_date) AS first_seen_date FROM stored_facts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known_customers) GROUP BY customer_id
), products AS (
  SELECT product_id, CAST(round(CAST(sum(price) AS DECIMAL(28, 8)) / count(price), 2) AS DECIMAL(10, 2)) AS avg_price FROM stored_facts
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM known_products) GROUP BY product_id
)
SELECT 'dim_customer' AS table_name, c.customer_id AS key, f.country, first_seen_date, NULL AS avg_price FROM customers c LEFT JOIN firsts f ON c.customer_id = f.customer_id
UNION ALL SELECT 'dim_product', product_id, NULL, NULL, avg_price FROM products
UNION ALL SELECT DISTINCT 'dim_date', CAST(order_date AS VARCHAR), NULL, CAST(NULL AS DATE), NULL FROM stored_facts
  WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date_key FROM known_dates)
