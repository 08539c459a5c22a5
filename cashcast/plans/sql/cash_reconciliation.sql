WITH RECURSIVE {{dating_base}},
cand AS ({{rung_candidates}}),
{{snap_walk}},
dated AS ({{dated_open}}),
all_open AS (SELECT * FROM c WHERE status = 'present')
SELECT reason, count(*) AS invoices, sum(amount) AS amount FROM (
  SELECT CASE WHEN doc_date IS NULL THEN 'no_invoice_date'
              WHEN DATE '2024-07-28' - doc_date > 120 THEN 'aged_out' END AS reason, amount
  FROM all_open WHERE doc_date IS NULL OR DATE '2024-07-28' - doc_date > 120
  UNION ALL
  SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM lad WHERE lad.company = d.company AND lad.cust_id = d.cust_id) THEN 'no_history'
              WHEN predicted_date IS NULL THEN 'ladder_exhausted' ELSE 'dated' END, amount
  FROM dated d
) GROUP BY reason
