-- Staging after a backfill run over 2026-09-01..2026-10-15.
SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10,2)) AS price, CAST(quantity AS INTEGER) AS quantity, payment_method, country, date FROM landed_orders
WHERE date BETWEEN DATE '2026-09-01' AND DATE '2026-10-15'
