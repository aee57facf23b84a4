-- Total revenue over facts, days, customers and products.
WITH f AS (SELECT SUM(total_amount) AS t FROM stored_facts),
d AS (SELECT SUM(r) AS t FROM (SELECT SUM(total_amount) AS r FROM stored_facts GROUP BY order_date)),
c AS (SELECT SUM(r) AS t FROM (SELECT SUM(total_amount) AS r FROM stored_facts GROUP BY customer_id)),
p AS (SELECT SUM(r) AS t FROM (SELECT SUM(total_amount) AS r FROM stored_facts GROUP BY product_id))
SELECT 'fact' AS route, CAST(f.t AS DECIMAL(38,2)) AS total, TRUE AS agrees FROM f
UNION ALL SELECT 'daily', CAST(d.t AS DECIMAL(38,2)), d.t IS NOT DISTINCT FROM f.t FROM d, f
UNION ALL SELECT 'customer', CAST(c.t AS DECIMAL(38,2)), c.t IS NOT DISTINCT FROM f.t FROM c, f
UNION ALL SELECT 'product', CAST(p.t AS DECIMAL(38,2)), p.t IS NOT DISTINCT FROM f.t FROM p, f
