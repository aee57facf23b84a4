-- The four fact checks for as-of day 2025-06-30.
WITH per_id AS (
    SELECT order_id, COUNT(*) AS n FROM stored_facts GROUP BY order_id
), t AS (
    SELECT (SELECT COUNT(*) FROM stored_facts WHERE order_id IS NULL) AS not_null,
           (SELECT COUNT(*) FROM per_id WHERE n > 1) AS uniq,
           (SELECT COUNT(*) FROM stored_facts WHERE order_date = DATE '2025-06-30') AS fresh,
           (SELECT COUNT(*) FROM stored_facts WHERE total_amount <= 0) AS pos
)
SELECT 'not_null' AS check_name, 'error' AS severity, CAST(not_null AS BIGINT) AS observed, not_null = 0 AS passed FROM t
UNION ALL SELECT 'unique', 'error', CAST(uniq AS BIGINT), uniq = 0 FROM t
UNION ALL SELECT 'freshness', 'error', CAST(fresh AS BIGINT), fresh > 0 FROM t
UNION ALL SELECT 'positive', 'warning', CAST(pos AS BIGINT), pos = 0 FROM t
