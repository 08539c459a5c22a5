WITH c AS ({{clean_ledger}}),
cal AS ({{calendar}}),
hist AS ({{hist}}),
med AS (SELECT company, cust_id, quantile_cont(v, 0.5) AS median_lag FROM hist GROUP BY ALL),
o AS (
  SELECT c.ref_nbr, c.cust_id, c.doc_date, m.median_lag,
    c.doc_date + CAST(round_even(m.median_lag, 0) AS INTEGER) AS d
  FROM c LEFT JOIN med m ON m.company = c.company AND m.cust_id = c.cust_id
  WHERE c.status = 'present' AND DATE '2024-07-28' - c.doc_date <= 120
),
s AS (
  SELECT o.*, (SELECT min(calendar_date) FROM cal WHERE is_business AND calendar_date >= o.d) AS shifted_date FROM o
)
SELECT ref_nbr, cust_id, doc_date, median_lag, shifted_date, dayname(shifted_date) AS shifted_weekday FROM s
