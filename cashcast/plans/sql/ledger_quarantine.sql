SELECT * FROM (
  SELECT *, 'bad_status' AS reason FROM ledger WHERE status IS NULL OR status NOT IN ('past', 'present')
  UNION ALL SELECT *, 'no_amount' FROM ledger WHERE amount IS NULL
  UNION ALL SELECT *, 'non_positive_amount' FROM ledger WHERE amount <= 0
  UNION ALL SELECT *, 'no_invoice_date' FROM ledger WHERE doc_date IS NULL
  UNION ALL SELECT *, 'settled_without_payment_date' FROM ledger WHERE status = 'past' AND collection_date IS NULL
  UNION ALL SELECT *, 'paid_before_invoice' FROM ledger WHERE floor(collection_date) < floor(doc_date)
)
