-- Per product and day: orders, units and revenue.
SELECT product_id, order_date, COUNT(order_id) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM stored_facts
WHERE product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY product_id, order_date
