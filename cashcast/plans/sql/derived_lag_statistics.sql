WITH c AS ({{clean_ledger}}),
h AS (
  SELECT company, cust_id, CAST(collection_date - doc_date AS DOUBLE) AS v
  FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND doc_date IS NOT NULL
),
g AS (SELECT company, cust_id, {{lag_measures}} FROM h GROUP BY ALL),
vc AS (SELECT company, cust_id, v, count(*) AS n FROM h GROUP BY ALL),
modes AS (
  SELECT company, cust_id, min(v) FILTER (WHERE n = top) AS mode
  FROM (SELECT *, max(n) OVER (PARTITION BY company, cust_id) AS top FROM vc) GROUP BY ALL
)
SELECT g.company, g.cust_id, mean, median, stddev, variance, count, min, max, m.mode,
  p30, p60, p70, p80, p90, p100, iqr, range
FROM g JOIN modes m USING (company, cust_id)
