-- Null and repeated key values of each keyed table.
SELECT 'stored_facts' AS table_name, 'order_id' AS key_column,
       CAST(COALESCE(SUM(n) FILTER (WHERE order_id IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE order_id IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT order_id, COUNT(*) AS n FROM stored_facts GROUP BY order_id) AS g
UNION ALL
SELECT 'known_customers' AS table_name, 'customer_id' AS key_column,
       CAST(COALESCE(SUM(n) FILTER (WHERE customer_id IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE customer_id IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT customer_id, COUNT(*) AS n FROM known_customers GROUP BY customer_id) AS g
UNION ALL
SELECT 'known_products' AS table_name, 'product_id' AS key_column,
       CAST(COALESCE(SUM(n) FILTER (WHERE product_id IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE product_id IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT product_id, COUNT(*) AS n FROM known_products GROUP BY product_id) AS g
UNION ALL
SELECT 'known_dates' AS table_name, 'date_key' AS key_column,
       CAST(COALESCE(SUM(n) FILTER (WHERE date_key IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE date_key IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT date_key, COUNT(*) AS n FROM known_dates GROUP BY date_key) AS g
UNION ALL
SELECT 'run_log' AS table_name, 'run_id' AS key_column,
       CAST(COALESCE(SUM(n) FILTER (WHERE run_id IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE run_id IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT run_id, COUNT(*) AS n FROM run_log GROUP BY run_id) AS g
