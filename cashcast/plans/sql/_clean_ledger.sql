SELECT
  ref_nbr,
  coalesce(upper(company), 'Not Available') AS company,
  coalesce(upper(company_id), 'Not Available') AS company_id,
  coalesce(upper(cust_id), 'Not Available') AS cust_id,
  coalesce(upper(customer_name), 'Not Available') AS customer_name,
  upper(bu_leader) AS bu_leader,
  upper(collection_agent) AS collection_agent,
  doc_type,
  DATE '1899-12-30' + CAST(floor(doc_date) AS INTEGER) AS doc_date,
  DATE '1899-12-30' + CAST(floor(collection_date) AS INTEGER) AS collection_date,
  DATE '1899-12-30' + CAST(floor(due_date) AS INTEGER) AS due_date,
  amount, status, dso_days, extracted_at
FROM ledger
WHERE amount > 0
