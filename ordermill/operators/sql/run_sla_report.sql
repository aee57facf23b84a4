WITH runs AS (SELECT *, CAST(start_time AS DATE) AS day FROM run_log WHERE dag_name = 'shop_orders_daily'),
done AS (SELECT * FROM runs WHERE status = 'success' AND end_time IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY day ORDER BY end_time, run_id) = 1),
loaded AS (SELECT d.run_id, count(DISTINCT d.date) AS days, count(l.date) AS n
           FROM (SELECT DISTINCT run_id, date FROM run_days WHERE date IS NOT NULL) d
           LEFT JOIN landed_orders l ON l.date = d.date GROUP BY d.run_id),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM runs)
SELECT days.day, done.run_id, done.end_time, coalesce(done.end_time <= days.day + INTERVAL 7 HOUR, false),
       done.rows_processed,
       CASE WHEN done.day IS NOT NULL THEN coalesce(loaded.days, 0) END,
       CASE WHEN done.day IS NOT NULL THEN coalesce(loaded.n, 0) END,
       done.rows_processed - coalesce(loaded.n, 0)
FROM days LEFT JOIN done USING (day) LEFT JOIN loaded ON loaded.run_id = done.run_id
