-- Landed rows that fail a loading rule, counted per first failing rule.
SELECT reason, COUNT(*) AS rows
FROM (
    SELECT CASE WHEN order_id IS NULL THEN 'null_order_id'
                WHEN NOT regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     OR order_timestamp IS NULL
                     OR TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) IS NULL THEN 'bad_timestamp'
                WHEN price IS NULL OR quantity IS NULL THEN 'missing_amount'
                WHEN price * quantity <= 0 THEN 'non_positive_amount' END AS reason
    FROM landed_orders
) AS t
WHERE reason IS NOT NULL
GROUP BY reason
