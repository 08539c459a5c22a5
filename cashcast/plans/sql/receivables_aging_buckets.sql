WITH c AS ({{clean_ledger}}),
o AS (
  SELECT company, amount, DATE '2024-07-28' - doc_date AS age FROM c WHERE status = 'present'
),
b AS (
  SELECT company, amount,
    CASE WHEN age IS NULL THEN 'no invoice date' WHEN age < 0 THEN 'not yet due' WHEN age <= 30 THEN '0-30'
         WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' WHEN age <= 120 THEN '91-120' ELSE 'over 120' END AS age_band
  FROM o
),
g AS (SELECT company, age_band, count(*) AS invoices, sum(amount) AS amount FROM b GROUP BY ALL)
SELECT company, age_band, invoices, amount, CAST(amount AS DOUBLE) / sum(CAST(amount AS DOUBLE)) OVER (PARTITION BY company) AS share
FROM g
