WITH c AS ({{clean_ledger}})
SELECT ref_nbr, company, company_id, cust_id, customer_name, doc_date, due_date, amount,
  CAST(DATE '2024-07-28' - doc_date AS INTEGER) AS age,
  coalesce(DATE '2024-07-28' - doc_date <= 120, false) AS kept
FROM c WHERE status = 'present'
