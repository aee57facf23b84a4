WITH rows_ AS (SELECT date, lower(trim(payment_method)) AS method FROM landed_orders),
days AS (SELECT date, count(*) AS total FROM rows_ GROUP BY date),
per AS (SELECT date, method, count(*) AS n FROM rows_ GROUP BY date, method),
near AS (SELECT d.date, d.total, p.method, sum(CASE WHEN p.date = d.date THEN n ELSE 0 END) AS day_rows,
                sum(CASE WHEN p.date < d.date THEN n ELSE 0 END) AS prior_rows
         FROM days d JOIN per p ON p.date BETWEEN d.date - 28 AND d.date GROUP BY ALL),
shares AS (SELECT *, day_rows / total AS day_share,
                  prior_rows / nullif(sum(prior_rows) OVER (PARTITION BY date), 0) AS prior_share FROM near)
SELECT date, method, CAST(day_rows AS BIGINT), day_share, prior_share, day_share - prior_share FROM shares
