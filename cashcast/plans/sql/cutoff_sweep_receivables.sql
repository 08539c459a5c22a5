WITH RECURSIVE c AS ({{clean_ledger}}),
cal AS ({{calendar}}),
hist AS ({{hist}}),
lad AS ({{ladders}}),
prof AS ({{profiles}}),
open_rows AS (
  SELECT row_number() OVER () AS rid, c.* FROM c WHERE status = 'present' AND doc_date IS NOT NULL
),
cand AS ({{rung_candidates}}),
{{snap_walk}},
cutoffs AS (
  SELECT CAST(x AS DATE) AS cutoff FROM generate_series(TIMESTAMP '2024-05-26', TIMESTAMP '2024-07-28', INTERVAL 7 DAY) t(x)
),
dated AS (
  SELECT k.cutoff, o.amount,
    (SELECT s.d FROM snapped s WHERE s.rid = o.rid AND s.d > k.cutoff ORDER BY s.rung LIMIT 1) AS predicted_date
  FROM open_rows o, cutoffs k WHERE k.cutoff - o.doc_date <= 120
)
SELECT cutoff, CAST(floor((predicted_date - cutoff - 1) / 7) + 1 AS INTEGER) AS week, sum(amount) AS amount
FROM dated WHERE predicted_date IS NOT NULL GROUP BY ALL
