WITH RECURSIVE {{detail_ctes}}
SELECT company, company_id, cust_id, customer_name, bu_leader, collection_agent, ref_nbr, doc_date, amount,
  final_date AS predicted_date, 'ARAging' AS type
FROM detail WHERE final_date IS NOT NULL
