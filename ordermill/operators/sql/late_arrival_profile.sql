-- Per landing day: rows by lag between landing day and order date.
SELECT date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag IS NULL) AS unreadable,
       COUNT(*) FILTER (WHERE lag < 0) AS dated_after,
       COUNT(*) FILTER (WHERE lag = 0) AS same_day,
       COUNT(*) FILTER (WHERE lag BETWEEN 1 AND 4) AS lag_1_to_4,
       COUNT(*) FILTER (WHERE lag BETWEEN 5 AND 7) AS lag_5_to_7,
       COUNT(*) FILTER (WHERE lag > 7) AS lag_over_7
FROM (SELECT date, CAST(date - (CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END) AS INTEGER) AS lag FROM landed_orders) AS t
GROUP BY date
