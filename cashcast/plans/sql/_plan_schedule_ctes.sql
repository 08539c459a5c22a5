t AS ({{trailing}}),
b AS ({{billing}}),
pm AS ({{plan_mapped}}),
enriched AS (
  SELECT pm.*, coalesce(t.trailing_lag, 30.0) AS lag, coalesce(b.billing_day, 30.0) AS billing_day
  FROM pm LEFT JOIN t ON pm.cust_id = t.cust_id LEFT JOIN b ON pm.cust_id = b.cust_id
),
months AS (
  SELECT e.*, m.k AS month_offset,
    CASE m.k WHEN 0 THEN fcst_2024_07 WHEN 1 THEN fcst_2024_08 WHEN 2 THEN fcst_2024_09 ELSE fcst_2024_10 END AS amount,
    CAST(least(floor(billing_day), 31) AS INTEGER) AS capped_day
  FROM enriched e, (VALUES (0), (1), (2), (3)) AS m(k)
),
dates AS (
  SELECT *, CAST(make_date(2024, 7, capped_day) + to_months(month_offset) AS DATE) AS invoice_date FROM months
),
raw AS (
  SELECT *, invoice_date + CAST(floor(lag) AS INTEGER) AS raw_pay_date FROM dates
),
sched AS (
  SELECT row_number() OVER () AS rid, *,
    CASE WHEN isodow(raw_pay_date) >= 6 THEN raw_pay_date + CAST(8 - isodow(raw_pay_date) AS INTEGER) ELSE raw_pay_date END AS rolled_pay_date
  FROM raw
),
plan_cand AS (
  SELECT s.rid, 1 AS rung, s.rolled_pay_date AS d0, coalesce(p.prof, []) AS prof
  FROM sched s LEFT JOIN prof p ON p.customer_name = s.customer_name AND p.cust_id = s.cust_id
),
plan_walk(rid, rung, k, d, done, prof) AS (
  SELECT rid, rung, 0, d0, false, prof FROM plan_cand
  UNION ALL
  SELECT w.rid, w.rung, w.k + 1, cal.adjusted_date, cal.adjusted_date = cal.calendar_date, w.prof
  FROM plan_walk w JOIN cal ON cal.calendar_date = w.d + CAST((((w.prof[w.k + 1] - (isodow(w.d) - 1)) % 7) + 7) % 7 AS INTEGER)
  WHERE NOT w.done AND w.k < len(w.prof)
),
plan_snapped AS (
  SELECT rid, CASE WHEN len(prof) = 0 THEN (SELECT adjusted_date FROM cal WHERE calendar_date = last_d) ELSE last_d END AS d
  FROM (SELECT rid, rung, arg_max(d, k) AS last_d, any_value(prof) AS prof FROM plan_walk GROUP BY rid, rung)
),
schedule AS ({{plan_schedule}})
