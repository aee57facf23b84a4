-- Lake rows dated after the staging mark.
SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10,2)) AS price, CAST(quantity AS INTEGER) AS quantity, payment_method, country, date FROM landed_orders
WHERE (SELECT MAX(date) FROM staged_orders) IS NULL OR date > (SELECT MAX(date) FROM staged_orders)
