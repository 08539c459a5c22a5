WITH c AS ({{clean_ledger}}),
vc AS (
  SELECT company, cust_id, dso_days, count(*) AS n
  FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
  GROUP BY ALL
)
SELECT company, cust_id, max(n) AS mode_count FROM vc GROUP BY ALL
