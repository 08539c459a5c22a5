WITH c AS ({{clean_ledger}}), hist AS ({{hist}}),
invoices AS (
  SELECT row_number() OVER () AS id, company, cust_id, amount::DOUBLE AS amount, DATE '2024-07-28' - doc_date AS age
  FROM c WHERE status = 'present' AND DATE '2024-07-28' - doc_date <= 120
),
lags AS (
  SELECT id, amount, floor((floor(v) - age - 1) / 7) + 1 AS week
  FROM invoices i LEFT JOIN hist h ON i.company = h.company AND i.cust_id = h.cust_id AND floor(v) > age
),
chances AS (
  SELECT id, amount, week, count(*) / sum(count(*)) OVER (PARTITION BY id) AS p FROM lags GROUP BY id, amount, week
)
SELECT CAST(week AS INTEGER) AS week, sum(amount * p) AS expected_amount, sqrt(sum(amount * amount * p * (1 - p))) AS stddev
FROM chances GROUP BY week
