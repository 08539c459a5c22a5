SELECT company, cust_id,
  list_concat([a[1]],
    CASE WHEN k2 THEN [a[2]] ELSE [] END, CASE WHEN k3 THEN [a[3]] ELSE [] END,
    CASE WHEN k4 THEN [a[4]] ELSE [] END, CASE WHEN k5 THEN [a[5]] ELSE [] END) AS ladder
FROM (
  SELECT *, a[5] > l4 + 14 AS k5 FROM (
    SELECT *, CASE WHEN k4 THEN a[4] ELSE l3 END AS l4 FROM (
      SELECT *, a[4] > l3 + 14 AS k4 FROM (
        SELECT *, CASE WHEN k3 THEN a[3] ELSE l2 END AS l3 FROM (
          SELECT *, a[3] > l2 + 14 AS k3 FROM (
            SELECT *, CASE WHEN k2 THEN a[2] ELSE a[1] END AS l2 FROM (
              SELECT *, a[2] > a[1] + 14 AS k2 FROM (
                SELECT s.company, s.cust_id,
                  list_sort([round(s.median, 6), round(m.mode, 6), round(s.mean, 6), round(s.p80, 6), round(s.p100, 6)]) AS a
                FROM (
                  SELECT company, cust_id, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
                    quantile_cont(v, 0.8) AS p80, quantile_cont(v, 1.0) AS p100
                  FROM hist GROUP BY ALL
                ) s JOIN (
                  SELECT company, cust_id, min(v) FILTER (WHERE n = top) AS mode FROM (
                    SELECT *, max(n) OVER (PARTITION BY company, cust_id) AS top
                    FROM (SELECT company, cust_id, v, count(*) AS n FROM hist GROUP BY ALL)
                  ) GROUP BY ALL
                ) m USING (company, cust_id)
              )
            )
          )
        )
      )
    )
  )
)
