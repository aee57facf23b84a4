-- The 10 latest runs, ties by run id.
SELECT * FROM run_log
ORDER BY start_time DESC, run_id ASC
LIMIT 10
