WITH c AS ({{clean_ledger}}),
checks AS (
  SELECT 'bad_status' AS check_name, count(*) FILTER (WHERE status IS NULL OR status NOT IN ('past', 'present')) AS rows FROM ledger
  UNION ALL SELECT 'no_amount', count(*) FILTER (WHERE amount IS NULL) FROM ledger
  UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE amount <= 0) FROM ledger
  UNION ALL SELECT 'no_invoice_date', count(*) FILTER (WHERE doc_date IS NULL) FROM ledger
  UNION ALL SELECT 'settled_without_payment_date', count(*) FILTER (WHERE status = 'past' AND collection_date IS NULL) FROM ledger
  UNION ALL SELECT 'paid_before_invoice', count(*) FILTER (WHERE floor(collection_date) < floor(doc_date)) FROM ledger
  UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ledger
    GROUP BY ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_type,
      doc_date, collection_date, due_date, amount, status, dso_days, extracted_at HAVING count(*) > 1)
  UNION ALL SELECT 'dso_mismatch', count(*) FROM c
    WHERE status = 'past' AND dso_days IS NOT NULL AND collection_date IS NOT NULL AND doc_date IS NOT NULL
      AND dso_days <> (collection_date - doc_date)
)
SELECT check_name, CAST(rows AS BIGINT) AS rows, rows / (SELECT count(*) FROM ledger) AS share FROM checks
