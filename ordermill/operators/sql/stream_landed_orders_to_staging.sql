-- Staging after streaming every landed row in once.
SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10,2)) AS price, CAST(quantity AS INTEGER) AS quantity, payment_method, country, date FROM landed_orders
