-- Each staged row as a fact row.
SELECT order_id, customer_id, product_id, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date, quantity, price,
       CAST(price * quantity AS DECIMAL(12,2)) AS total_amount, payment_method
FROM staged_orders
