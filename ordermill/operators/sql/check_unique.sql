-- Order ids on more than one fact row, NULL ids as one group.
SELECT order_id, COUNT(*) AS occurrences
FROM stored_facts
GROUP BY order_id
HAVING COUNT(*) > 1
