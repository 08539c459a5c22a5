WITH c AS ({{clean_ledger}}),
h AS (SELECT company, cust_id, dso_days AS v FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL),
g AS (SELECT company, cust_id, count(*) AS n, avg(v) AS mean_lag, sum(v * v) - sum(v) * sum(v) / count(*) AS spread FROM h GROUP BY company, cust_id),
m AS (SELECT company, count(*) AS rows, avg(v) AS m FROM h GROUP BY company),
k AS (
  SELECT company, m, s, greatest((between - (r - 1) * s) / nullif(rows - squares / rows, 0), 0) AS a
  FROM (
    SELECT company, any_value(m) AS m, any_value(rows) AS rows, count(*) AS r, sum(n * n) AS squares,
      sum(greatest(spread, 0)) / nullif(any_value(rows) - count(*), 0) AS s, sum(n * (mean_lag - m) ** 2) AS between
    FROM g JOIN m USING (company) GROUP BY company
  )
),
customers AS (SELECT company, cust_id FROM g UNION SELECT company, cust_id FROM c WHERE status = 'present'),
w AS (
  SELECT u.company, u.cust_id, coalesce(n, 0) AS n, mean_lag, m, coalesce(n * CASE WHEN s IS NOT NULL THEN a END / nullif(n * a + s, 0), 0) AS weight
  FROM customers u LEFT JOIN g USING (company, cust_id) LEFT JOIN k USING (company)
)
SELECT company, cust_id, n, mean_lag, weight, CASE WHEN n = 0 THEN m ELSE weight * mean_lag + (1 - weight) * m END AS pooled_lag FROM w
