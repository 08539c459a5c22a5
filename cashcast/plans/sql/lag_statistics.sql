WITH c AS ({{clean_ledger}}),
h AS (
  SELECT company, company_id, customer_name, cust_id, CAST(dso_days AS DOUBLE) AS v
  FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
),
g AS (
  SELECT company, company_id, customer_name, cust_id,
    GROUPING(company, company_id, customer_name, cust_id) AS gid,
    {{lag_measures}}
  FROM h
  GROUP BY GROUPING SETS ((company), (company_id), (customer_name), (customer_name, cust_id), (company, cust_id))
),
value_counts AS (
  SELECT company, company_id, customer_name, cust_id,
    GROUPING(company, company_id, customer_name, cust_id) AS gid, v, count(*) AS n
  FROM h
  GROUP BY GROUPING SETS ((company, v), (company_id, v), (customer_name, v), (customer_name, cust_id, v), (company, cust_id, v))
),
modes AS (
  SELECT gid, company, company_id, customer_name, cust_id,
    min(v) FILTER (WHERE n = top) AS mode
  FROM (SELECT *, max(n) OVER (PARTITION BY gid, company, company_id, customer_name, cust_id) AS top FROM value_counts)
  GROUP BY ALL
)
SELECT
  CASE g.gid WHEN 7 THEN 'company' WHEN 11 THEN 'company_id' WHEN 13 THEN 'customer_name'
    WHEN 12 THEN 'customer_name,cust_id' WHEN 6 THEN 'company,cust_id' END AS grain,
  g.company, g.company_id, g.customer_name, g.cust_id,
  mean, median, stddev, variance, count, min, max, m.mode, p30, p60, p70, p80, p90, p100, iqr, range
FROM g JOIN modes m
  ON g.gid = m.gid
  AND g.company IS NOT DISTINCT FROM m.company AND g.company_id IS NOT DISTINCT FROM m.company_id
  AND g.customer_name IS NOT DISTINCT FROM m.customer_name AND g.cust_id IS NOT DISTINCT FROM m.cust_id
