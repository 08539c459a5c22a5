WITH years AS (SELECT CAST(y AS INTEGER) AS y FROM range(2023, 2028) t(y)),
fixed AS (
  SELECT make_date(y, m, d) AS hd FROM years, (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) f(m, d)
),
floating AS (
  SELECT CASE WHEN nth = -1
      THEN last_day(make_date(y, m, 1)) - CAST(((isodow(last_day(make_date(y, m, 1))) - 1 - wd) % 7 + 7) % 7 AS INTEGER)
      ELSE make_date(y, m, 1) + CAST(((wd - (isodow(make_date(y, m, 1)) - 1)) % 7 + 7) % 7 AS INTEGER) + 7 * (nth - 1)
    END AS hd
  FROM years, (VALUES (1, 0, 3), (2, 0, 3), (5, 0, -1), (9, 0, 1), (10, 0, 2), (11, 3, 4)) f(m, wd, nth)
),
observed AS (
  SELECT CASE WHEN isodow(hd) = 6 THEN hd - 1 ELSE hd + 1 END AS hd FROM fixed WHERE isodow(hd) >= 6
),
generated AS (SELECT hd FROM fixed UNION SELECT hd FROM floating UNION SELECT hd FROM observed),
listed AS (SELECT DISTINCT holiday_date AS hd FROM holiday_calendar WHERE holiday_date IS NOT NULL)
SELECT coalesce(g.hd, l.hd) AS holiday_date, g.hd IS NOT NULL AS generated, l.hd IS NOT NULL AS listed
FROM generated g FULL OUTER JOIN listed l ON g.hd = l.hd
