-- Runs, finished runs, durations and rows loaded per job name and status.
SELECT dag_name, status, COUNT(*) AS runs, COUNT(end_time) AS finished,
       AVG(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS mean_seconds,
       MAX(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds,
       CAST(SUM(rows_processed) AS BIGINT) AS rows_processed
FROM run_log
GROUP BY dag_name, status
