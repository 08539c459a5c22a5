ranked AS (
  SELECT gk, x, row_number() OVER (PARTITION BY gk ORDER BY x) AS pos FROM cands
),
thin(gk, pos, last_kept, ladder) AS (
  SELECT gk, pos, x, [x] FROM ranked WHERE pos = 1
  UNION ALL
  SELECT t.gk, r.pos,
    CASE WHEN r.x > t.last_kept + 14 THEN r.x ELSE t.last_kept END,
    CASE WHEN r.x > t.last_kept + 14 THEN list_append(t.ladder, r.x) ELSE t.ladder END
  FROM thin t JOIN ranked r ON r.gk = t.gk AND r.pos = t.pos + 1
),
thinned AS (SELECT gk, arg_max(ladder, pos) AS ladder FROM thin GROUP BY gk)
