WITH RECURSIVE c AS ({{clean_ledger}}),
h AS (
  SELECT company, cust_id, CAST(dso_days AS DOUBLE) AS v
  FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
),
vc AS (SELECT company, cust_id, v, count(*) AS n FROM h GROUP BY ALL),
modes AS (
  SELECT company, cust_id, min(v) FILTER (WHERE n = top) AS mode
  FROM (SELECT *, max(n) OVER (PARTITION BY company, cust_id) AS top FROM vc) GROUP BY ALL
),
stats AS (
  SELECT company, cust_id, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
    quantile_cont(v, 0.8) AS p80, quantile_cont(v, 1.0) AS p100
  FROM h GROUP BY ALL
),
cands AS (
  SELECT company, cust_id, round(x, 6) AS x, row_number() OVER (PARTITION BY company, cust_id ORDER BY round(x, 6)) AS pos
  FROM (
    SELECT s.company, s.cust_id, unnest([s.median, m.mode, s.mean, s.p80, s.p100]) AS x
    FROM stats s JOIN modes m USING (company, cust_id)
  )
),
walk AS (
  SELECT company, cust_id, pos, x AS last_kept, [x] AS ladder FROM cands WHERE pos = 1
  UNION ALL
  SELECT w.company, w.cust_id, c.pos,
    CASE WHEN c.x > w.last_kept + 14 THEN c.x ELSE w.last_kept END,
    CASE WHEN c.x > w.last_kept + 14 THEN list_append(w.ladder, c.x) ELSE w.ladder END
  FROM walk w JOIN cands c ON c.company = w.company AND c.cust_id = w.cust_id AND c.pos = w.pos + 1
)
SELECT company, cust_id, ladder FROM walk WHERE pos = 5
