-- Days of 2025-07-01..2026-12-31 without a landed row.
SELECT CAST(d AS DATE) AS day
FROM range(DATE '2025-07-01', DATE '2026-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT date FROM landed_orders)
