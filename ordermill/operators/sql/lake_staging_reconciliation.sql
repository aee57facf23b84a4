-- Per day: lake and staging row counts and their status.
WITH l AS (SELECT date, COUNT(*) AS n FROM landed_orders GROUP BY date),
s AS (SELECT date, COUNT(*) AS n FROM staged_orders GROUP BY date),
j AS (
    SELECT COALESCE(l.date, s.date) AS date, CAST(COALESCE(l.n, 0) AS BIGINT) AS lake_rows, CAST(COALESCE(s.n, 0) AS BIGINT) AS staged_rows
    FROM l FULL OUTER JOIN s ON l.date = s.date
)
SELECT date, lake_rows, staged_rows,
       CASE WHEN staged_rows = 0 THEN 'missing'
            WHEN lake_rows = 0 THEN 'not_in_lake'
            WHEN staged_rows = lake_rows THEN 'match'
            WHEN staged_rows % lake_rows = 0 AND staged_rows > lake_rows THEN 'duplicated'
            ELSE 'differs' END AS status
FROM j
