WITH landed AS (
  SELECT order_id, customer_id, product_id, order_timestamp, CAST(price AS DECIMAL(10, 2)) AS price, CAST(quantity AS INT) AS quantity,
    payment_method, country, date, 1 AS in_lake, 0 AS in_staging
  FROM landed_orders WHERE date <= (SELECT max(date) FROM staged_orders)
), counts AS (
  SELECT date, sum(in_lake) AS landed, sum(in_staging) AS staged
  FROM (SELECT * FROM landed UNION ALL SELECT *, 0, 1 FROM staged_orders)
  GROUP BY order_id, customer_id, product_id, order_timestamp, price, quantity, payment_method, country, date
)
SELECT date, sum(staged) AS rows_before, sum(landed) AS rows_after,
  sum(greatest(landed - staged, 0)) AS missing_rows, sum(greatest(staged - landed, 0)) AS surplus_rows
FROM counts GROUP BY date HAVING sum(landed) > 0 AND sum(abs(landed - staged)) > 0
