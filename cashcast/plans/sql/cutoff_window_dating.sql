WITH RECURSIVE {{dating_base}},
raw_cand AS (
  SELECT o.rid, r.rung, o.doc_date + CAST(round_even(r.lag, 0) AS INTEGER) AS c0, coalesce(p.prof, []) AS prof
  FROM open_rows o
  JOIN lad l ON l.company = o.company AND l.cust_id = o.cust_id
  CROSS JOIN LATERAL (SELECT unnest(l.ladder) AS lag, generate_subscripts(l.ladder, 1) AS rung) r
  LEFT JOIN prof p ON p.customer_name = o.customer_name AND p.cust_id = o.cust_id
),
cand AS (
  SELECT rid, rung, prof,
    CASE WHEN c0 - DATE '2024-07-28' > -7 AND c0 - DATE '2024-07-28' < 10 THEN DATE '2024-07-30'
         WHEN c0 - DATE '2024-07-28' >= 10 THEN c0 - 7 ELSE c0 END AS d0
  FROM raw_cand
),
{{snap_walk}},
dated AS ({{dated_open}})
SELECT ref_nbr, company, company_id, cust_id, doc_date, amount, predicted_date FROM dated
