-- Each exact payment method and country value, its rows and canonical form.
SELECT 'payment_method' AS column_name, payment_method AS value, COUNT(*) AS rows,
       lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS canonical
FROM landed_orders GROUP BY payment_method
UNION ALL
SELECT 'country', country, COUNT(*), upper(regexp_replace(country, '^\s+|\s+$', '', 'g'))
FROM landed_orders GROUP BY country
