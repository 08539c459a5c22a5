WITH RECURSIVE {{schedule_cte}}, records AS ({{records}})
SELECT o.company, o.company_id, r.cust_id, r.customer_name, o.bu_leader, o.collection_agent, '' AS ref_nbr,
  r.invoice_date AS doc_date, r.amount, r.pay_date AS predicted_date, 'Forecast' AS type
FROM records r LEFT JOIN owner_map o ON o.customer_name = r.customer_name AND o.cust_id = r.cust_id
