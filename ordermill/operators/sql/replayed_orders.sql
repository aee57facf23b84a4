-- Staged order ids already in the fact table, and whether every replay matches a stored row.
WITH s AS (
SELECT order_id, customer_id, product_id, CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS order_date, quantity, price,
       CAST(price * quantity AS DECIMAL(12,2)) AS total_amount, payment_method
FROM staged_orders
), b AS (
    SELECT s.order_id, s.n AS staged_rows, t.n AS stored_rows
    FROM (SELECT order_id, COUNT(*) AS n FROM s WHERE order_id IS NOT NULL GROUP BY order_id) AS s
    JOIN (SELECT order_id, COUNT(*) AS n FROM stored_facts WHERE order_id IS NOT NULL GROUP BY order_id) AS t
      ON s.order_id = t.order_id
), bad AS (
    SELECT DISTINCT s.order_id FROM s
    WHERE s.order_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stored_facts AS f
        WHERE f.order_id = s.order_id
          AND f.customer_id IS NOT DISTINCT FROM s.customer_id
          AND f.product_id IS NOT DISTINCT FROM s.product_id
          AND f.order_date IS NOT DISTINCT FROM s.order_date
          AND f.quantity IS NOT DISTINCT FROM s.quantity
          AND f.price IS NOT DISTINCT FROM s.price
          AND f.total_amount IS NOT DISTINCT FROM s.total_amount
          AND f.payment_method IS NOT DISTINCT FROM s.payment_method)
)
SELECT b.order_id, CAST(b.staged_rows AS BIGINT) AS staged_rows, CAST(b.stored_rows AS BIGINT) AS stored_rows,
       b.order_id NOT IN (SELECT order_id FROM bad) AS same_values
FROM b
