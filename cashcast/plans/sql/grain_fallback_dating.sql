WITH RECURSIVE c AS ({{clean_ledger}}),
cal AS ({{calendar}}),
prof AS ({{profiles}}),
rows3 AS (
  SELECT CAST(dso_days AS DOUBLE) AS v, ['1'] AS g, [company, cust_id] AS k FROM c
    WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
  UNION ALL SELECT CAST(dso_days AS DOUBLE), ['2'], [company_id] FROM c
    WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
  UNION ALL SELECT CAST(dso_days AS DOUBLE), ['3'], [company] FROM c
    WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
),
stats AS (
  SELECT list_concat(g, k) AS gk, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
    quantile_cont(v, 0.8) AS p80, quantile_cont(v, 1.0) AS p100
  FROM rows3 GROUP BY 1
),
modes AS (
  SELECT gk, min(v) FILTER (WHERE n = top) AS mode FROM (
    SELECT *, max(n) OVER (PARTITION BY gk) AS top
    FROM (SELECT list_concat(g, k) AS gk, v, count(*) AS n FROM rows3 GROUP BY 1, 2)) GROUP BY gk
),
cands AS (
  SELECT gk, round(x, 6) AS x FROM (
    SELECT s.gk, unnest([s.median, m.mode, s.mean, s.p80, s.p100]) AS x FROM stats s JOIN modes m USING (gk))
),
{{thin_walk}},
open_rows AS (
  SELECT row_number() OVER () AS rid, c.* FROM c
  WHERE status = 'present' AND DATE '2024-07-28' - doc_date <= 120
),
chosen AS (
  SELECT o.rid,
    CASE WHEN t1.ladder IS NOT NULL THEN 'company,cust_id' WHEN t2.ladder IS NOT NULL THEN 'company_id'
         WHEN t3.ladder IS NOT NULL THEN 'company' END AS stats_grain,
    coalesce(t1.ladder, t2.ladder, t3.ladder) AS ladder
  FROM open_rows o
  LEFT JOIN thinned t1 ON t1.gk = ['1', o.company, o.cust_id]
  LEFT JOIN thinned t2 ON t2.gk = ['2', o.company_id]
  LEFT JOIN thinned t3 ON t3.gk = ['3', o.company]
),
cand AS (
  SELECT o.rid, r.rung, o.doc_date + CAST(round_even(r.lag - 4, 0) AS INTEGER) AS d0, coalesce(p.prof, []) AS prof
  FROM open_rows o JOIN chosen ch ON ch.rid = o.rid
  CROSS JOIN LATERAL (SELECT unnest(ch.ladder) AS lag, generate_subscripts(ch.ladder, 1) AS rung) r
  LEFT JOIN prof p ON p.customer_name = o.customer_name AND p.cust_id = o.cust_id
),
{{snap_walk}},
dated AS ({{dated_open}})
SELECT d.ref_nbr, d.company, d.company_id, d.cust_id, d.doc_date, d.amount, d.predicted_date, ch.stats_grain
FROM dated d JOIN chosen ch ON ch.rid = d.rid
