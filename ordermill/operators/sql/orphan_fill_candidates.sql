-- Orphan customer and product keys of the facts, with the staged rows carrying each.
SELECT 'customer_id' AS key_column, f.customer_id AS key_value, COUNT(*) AS fact_rows,
       CAST(COALESCE((SELECT COUNT(*) FROM staged_orders AS s WHERE s.customer_id = f.customer_id), 0) AS BIGINT) AS staged_rows
FROM stored_facts AS f
WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM known_customers WHERE customer_id IS NOT NULL)
GROUP BY f.customer_id
UNION ALL
SELECT 'product_id', f.product_id, COUNT(*),
       CAST(COALESCE((SELECT COUNT(*) FROM staged_orders AS s WHERE s.product_id = f.product_id), 0) AS BIGINT)
FROM stored_facts AS f
WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM known_products WHERE product_id IS NOT NULL)
GROUP BY f.product_id
