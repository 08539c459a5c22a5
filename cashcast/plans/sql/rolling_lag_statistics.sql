WITH c AS ({{clean_ledger}}),
w AS (
  SELECT CAST(month AS DATE) AS last_month, months, CAST(month - to_months(months - 1) AS DATE) AS first_day, CAST(month + INTERVAL 1 MONTH AS DATE) AS end_day
  FROM generate_series(TIMESTAMP '2022-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) s(month), (VALUES (3), (6), (12)) n(months)
),
r AS (
  SELECT company, cust_id, last_month, months, dso_days AS v
  FROM c JOIN w ON collection_date >= first_day AND collection_date < end_day WHERE status = 'past' AND dso_days IS NOT NULL
),
modes AS (
  SELECT company, cust_id, last_month, months, v AS mode FROM r GROUP BY company, cust_id, last_month, months, v
  QUALIFY row_number() OVER (PARTITION BY company, cust_id, last_month, months ORDER BY count(*) DESC, v) = 1
)
SELECT company, cust_id, last_month, months, count(*) AS count, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
  any_value(mode) AS mode, quantile_cont(v, 0.8) AS p80, max(v) AS p100
FROM r JOIN modes USING (company, cust_id, last_month, months) GROUP BY company, cust_id, last_month, months
