WITH once AS (SELECT DISTINCT * FROM stored_facts WHERE order_id IS NOT NULL)
SELECT * FROM once QUALIFY count(*) OVER (PARTITION BY order_id) = 1
