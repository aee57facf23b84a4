-- Calendar attributes of each distinct staged order date.
SELECT date_key,
       CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
       CAST(month(date_key) AS INTEGER) AS month,
       CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(year(date_key) AS INTEGER) AS year,
       dayofweek(date_key) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CASE WHEN regexp_matches(substr(order_timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(order_timestamp, 1, 10) AS DATE) END AS date_key FROM staged_orders) AS d
WHERE date_key IS NOT NULL
