WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_type,
        doc_date, collection_date, due_date, status, dso_days
      ORDER BY extracted_at DESC NULLS LAST, amount DESC NULLS LAST) AS v
    FROM ledger
  ) WHERE v = 1
)
SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_type,
  doc_date, collection_date, due_date, amount, status, dso_days, extracted_at
FROM latest o
WHERE NOT (o.status IS NOT DISTINCT FROM 'present' AND EXISTS (
  SELECT 1 FROM latest p
  WHERE p.status = 'past' AND p.extracted_at > o.extracted_at AND p.ref_nbr = o.ref_nbr
    AND (p.company, p.company_id, p.cust_id, p.customer_name, p.bu_leader, p.collection_agent, p.doc_type, p.doc_date, p.due_date, p.amount)
      IS NOT DISTINCT FROM
      (o.company, o.company_id, o.cust_id, o.customer_name, o.bu_leader, o.collection_agent, o.doc_type, o.doc_date, o.due_date, o.amount)
))
