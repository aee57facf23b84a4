-- Landed rows set aside, with the first rule they fail.
SELECT * FROM (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'null_order_id'
                WHEN CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END IS NULL THEN 'bad_timestamp'
                WHEN price IS NULL OR quantity IS NULL THEN 'missing_amount'
                WHEN price * quantity <= 0 THEN 'non_positive_amount' END AS reason
    FROM landed_orders
) AS t
WHERE reason IS NOT NULL
