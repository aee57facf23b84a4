-- Lake days at or before the staging mark that staging never received.
SELECT date, COUNT(*) AS lake_rows
FROM landed_orders
WHERE date <= (SELECT MAX(date) FROM staged_orders)
  AND date NOT IN (SELECT DISTINCT date FROM staged_orders)
GROUP BY date
