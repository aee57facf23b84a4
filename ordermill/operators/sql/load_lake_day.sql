-- Staging after appending the lake day 2026-09-12.
SELECT * FROM staged_orders
UNION ALL
SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10,2)) AS price, CAST(quantity AS INTEGER) AS quantity, payment_method, country, date FROM landed_orders WHERE date = DATE '2026-09-12'
