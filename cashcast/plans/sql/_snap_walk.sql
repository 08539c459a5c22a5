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
)
