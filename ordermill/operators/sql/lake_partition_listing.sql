-- Landing days holding at least one row.
SELECT DISTINCT date FROM landed_orders ORDER BY date
