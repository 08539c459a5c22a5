SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_type,
  doc_date, collection_date, due_date, amount, status, dso_days, extracted_at, count(*) AS copies
FROM ledger GROUP BY ALL HAVING count(*) > 1
