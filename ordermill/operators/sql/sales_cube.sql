SELECT k.country, CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method,
  grouping(k.country) = 1 AS all_countries, grouping(CAST(date_trunc('month', order_date) AS DATE)) = 1 AS all_months,
  grouping(payment_method) = 1 AS all_methods,
  count(order_id) AS total_orders, count(DISTINCT f.customer_id) AS customers, CAST(sum(total_amount) AS DECIMAL(38, 2)) AS revenue
FROM stored_facts f LEFT JOIN known_customers k ON f.customer_id = k.customer_id
GROUP BY CUBE (k.country, CAST(date_trunc('month', order_date) AS DATE), payment_method)
