-- Fact rows with an amount at or below zero.
SELECT COUNT(*) FILTER (WHERE total_amount <= 0) AS non_positive_count,
       COUNT(*) FILTER (WHERE total_amount <= 0) = 0 AS passed
FROM stored_facts
