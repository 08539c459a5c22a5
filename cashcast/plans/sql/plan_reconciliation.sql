WITH RECURSIVE {{schedule_cte}}, records AS ({{records}}),
labels(k, month_label) AS (VALUES (0, 'fcst_2024_07'), (1, 'fcst_2024_08'), (2, 'fcst_2024_09'), (3, 'fcst_2024_10')),
planned AS (
  SELECT 'fcst_2024_07' AS month_label, sum(fcst_2024_07) FILTER (WHERE fcst_2024_07 > 0) AS planned FROM revenue_plan
  UNION ALL SELECT 'fcst_2024_08', sum(fcst_2024_08) FILTER (WHERE fcst_2024_08 > 0) FROM revenue_plan
  UNION ALL SELECT 'fcst_2024_09', sum(fcst_2024_09) FILTER (WHERE fcst_2024_09 > 0) FROM revenue_plan
  UNION ALL SELECT 'fcst_2024_10', sum(fcst_2024_10) FILTER (WHERE fcst_2024_10 > 0) FROM revenue_plan
),
sched_months AS (
  SELECT l.month_label,
    sum(s.amount) AS scheduled,
    sum(s.amount) FILTER (WHERE contains(s.cust_id, 'TBD')) AS placeholder,
    sum(s.amount) FILTER (WHERE NOT coalesce(contains(s.cust_id, 'TBD'), false) AND s.invoice_date <= DATE '2024-07-28') AS before_cutoff
  FROM schedule s JOIN labels l ON l.k = s.month_offset WHERE s.amount > 0 GROUP BY l.month_label
),
fc AS (SELECT l.month_label, sum(r.amount) AS forecast FROM records r JOIN labels l ON l.k = r.month_offset GROUP BY 1)
SELECT l.month_label,
  CAST(coalesce(p.planned, 0) AS DECIMAL(18, 2)) AS planned, CAST(coalesce(s.scheduled, 0) AS DECIMAL(18, 2)) AS scheduled,
  CAST(coalesce(s.placeholder, 0) AS DECIMAL(18, 2)) AS placeholder, CAST(coalesce(s.before_cutoff, 0) AS DECIMAL(18, 2)) AS before_cutoff,
  CAST(coalesce(f.forecast, 0) AS DECIMAL(18, 2)) AS forecast
FROM labels l LEFT JOIN planned p USING (month_label) LEFT JOIN sched_months s USING (month_label) LEFT JOIN fc f USING (month_label)
