-- The latest staged landing day.
SELECT MAX(date) AS mark FROM staged_orders
