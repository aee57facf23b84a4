-- Fact rows dated on the as-of day 2025-06-30.
SELECT DATE '2025-06-30' AS as_of,
       COUNT(*) FILTER (WHERE order_date = DATE '2025-06-30') AS rows_on_day,
       COUNT(*) FILTER (WHERE order_date = DATE '2025-06-30') > 0 AS passed
FROM stored_facts
