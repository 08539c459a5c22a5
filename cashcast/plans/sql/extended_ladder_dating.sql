WITH RECURSIVE c AS ({{clean_ledger}}),
cal AS ({{calendar}}),
hist AS ({{hist}}),
prof AS ({{profiles}}),
stats AS (
  SELECT company, cust_id, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
    quantile_cont(v, 0.8) AS p80, quantile_cont(v, 1.0) AS p100
  FROM hist GROUP BY ALL
),
modes AS (
  SELECT company, cust_id, min(v) FILTER (WHERE n = top) AS mode FROM (
    SELECT *, max(n) OVER (PARTITION BY company, cust_id) AS top
    FROM (SELECT company, cust_id, v, count(*) AS n FROM hist GROUP BY ALL)) GROUP BY ALL
),
cands AS (
  SELECT [s.company, s.cust_id] AS gk, round(x, 6) AS x FROM (
    SELECT s.company, s.cust_id, unnest([s.median, m.mode, s.mean, s.p80, s.p100,
      s.p100 + 15, s.p100 + 30, s.p100 + 45, s.p100 + 60, s.p100 + 75, s.p100 + 90, s.p100 + 105, s.p100 + 120, s.p100 + 135]) AS x
    FROM stats s JOIN modes m USING (company, cust_id)
  ) s
),
{{thin_walk}},
lad AS (SELECT gk[1] AS company, gk[2] AS cust_id, ladder FROM thinned),
open_rows AS (
  SELECT row_number() OVER () AS rid, c.* FROM c
  WHERE status = 'present' AND DATE '2024-07-28' - doc_date <= 120
),
cand AS ({{rung_candidates}}),
{{snap_walk}},
dated AS ({{dated_open}})
SELECT ref_nbr, company, company_id, cust_id, doc_date, amount, predicted_date FROM dated
