WITH RECURSIVE
c AS ({{clean_ledger}}),
cal AS ({{calendar}}),
hist AS ({{hist}}),
lad AS ({{ladders}}),
prof AS ({{profiles}}),
open_rows AS (
  SELECT row_number() OVER () AS rid, c.* FROM c
  WHERE status = 'present' AND DATE '2024-07-28' - doc_date <= 120
),
cand AS (
  SELECT o.rid, r.rung, o.doc_date + CAST(round_even(r.lag - 4, 0) AS INTEGER) AS d0, coalesce(p.prof, []) AS prof
  FROM open_rows o
  JOIN lad l ON l.company = o.company AND l.cust_id = o.cust_id
  CROSS JOIN LATERAL (SELECT unnest(l.ladder) AS lag, generate_subscripts(l.ladder, 1) AS rung) r
  LEFT JOIN prof p ON p.customer_name = o.customer_name AND p.cust_id = o.cust_id
),
walk(rid, rung, k, d, done, prof) AS (
  SELECT rid, rung, 0, d0, false, prof FROM cand
  UNION ALL
  SELECT w.rid, w.rung, w.k + 1, cal.adjusted_date, cal.adjusted_date = cal.calendar_date, w.prof
  FROM walk w JOIN cal ON cal.calendar_date = w.d + CAST((((w.prof[w.k + 1] - (isodow(w.d) - 1)) % 7) + 7) % 7 AS INTEGER)
  WHERE NOT w.done AND w.k < len(w.prof)
),
snapped AS (
  SELECT rid, rung, CASE WHEN len(prof) = 0 THEN (SELECT adjusted_date FROM cal WHERE calendar_date = last_d) ELSE last_d END AS d
  FROM (SELECT rid, rung, arg_max(d, k) AS last_d, any_value(prof) AS prof FROM walk GROUP BY rid, rung)
),
dated AS ({{dated_open}})
SELECT ref_nbr, company, company_id, cust_id, customer_name, doc_date, amount, predicted_date FROM dated
