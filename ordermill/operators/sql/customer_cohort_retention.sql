-- Active customers per monthly cohort and months since the cohort month.
WITH cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', first_seen_date) AS DATE) AS cohort_month
    FROM known_customers WHERE first_seen_date IS NOT NULL
), active AS (
    SELECT DISTINCT f.customer_id, c.cohort_month,
           CAST((year(f.order_date) * 12 + month(f.order_date)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since
    FROM stored_facts AS f JOIN cohorts AS c ON f.customer_id = c.customer_id
    WHERE f.order_date IS NOT NULL
), sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since, COUNT(*) AS active_customers, s.cohort_size
FROM active AS a JOIN sizes AS s ON a.cohort_month = s.cohort_month
WHERE a.months_since >= 0
GROUP BY a.cohort_month, a.months_since, s.cohort_size
