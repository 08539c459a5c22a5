SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_type,
  doc_date, collection_date, due_date, amount, status, dso_days, extracted_at, line_id
FROM ledger_versions
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC, amount DESC NULLS LAST,
  ref_nbr DESC NULLS LAST, company DESC NULLS LAST, company_id DESC NULLS LAST, cust_id DESC NULLS LAST,
  customer_name DESC NULLS LAST, bu_leader DESC NULLS LAST, collection_agent DESC NULLS LAST, doc_type DESC NULLS LAST,
  doc_date DESC NULLS LAST, collection_date DESC NULLS LAST, due_date DESC NULLS LAST, status DESC NULLS LAST, dso_days DESC NULLS LAST) = 1
