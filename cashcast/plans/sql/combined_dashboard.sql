WITH RECURSIVE {{detail_ctes}}, {{plan_schedule_ctes}}, records AS ({{records}})
SELECT company, company_id, cust_id, customer_name, bu_leader, collection_agent, ref_nbr, doc_date, amount,
  final_date AS predicted_date, 'ARAging' AS type
FROM detail WHERE final_date IS NOT NULL
UNION ALL
SELECT o.company, o.company_id, r.cust_id, r.customer_name, o.bu_leader, o.collection_agent, '', r.invoice_date,
  r.amount, r.pay_date, 'Forecast'
FROM records r LEFT JOIN owner_map o ON o.customer_name = r.customer_name AND o.cust_id = r.cust_id
