WITH c AS ({{clean_ledger}}),
h AS (
  SELECT company, date_trunc('month', collection_date) AS payment_month, CAST(dso_days AS DOUBLE) AS v, amount
  FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
)
SELECT company, CAST(payment_month AS DATE) AS payment_month, count(*) AS invoices, sum(amount) AS amount,
  avg(v) AS mean_days, sum(v * CAST(amount AS DOUBLE)) / sum(CAST(amount AS DOUBLE)) AS amount_weighted_days,
  quantile_cont(v, 0.5) AS median_days
FROM h GROUP BY ALL
