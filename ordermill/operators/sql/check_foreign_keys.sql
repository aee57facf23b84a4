-- Fact rows and distinct values with no row in their dimension.
SELECT 'customer_id' AS fact_column,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS orphan_values,
       COUNT(*) = 0 AS passed
FROM stored_facts AS f
WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_customers AS d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT 'product_id' AS fact_column,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT f.product_id) AS BIGINT) AS orphan_values,
       COUNT(*) = 0 AS passed
FROM stored_facts AS f
WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_products AS d WHERE d.product_id = f.product_id)
UNION ALL
SELECT 'order_date' AS fact_column,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT f.order_date) AS BIGINT) AS orphan_values,
       COUNT(*) = 0 AS passed
FROM stored_facts AS f
WHERE f.order_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_dates AS d WHERE d.date_key = f.order_date)
