-- Fact rows without an order id.
SELECT COUNT(*) FILTER (WHERE order_id IS NULL) AS null_order_id_count,
       COUNT(*) FILTER (WHERE order_id IS NULL) = 0 AS passed
FROM stored_facts
