-- Staging replaced by the lake rows of 2025-10-01..2025-10-31.
SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10,2)) AS price, CAST(quantity AS INTEGER) AS quantity, payment_method, country, date FROM landed_orders
WHERE date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
