SELECT cust_id, avg(dso_days) FILTER (WHERE doc_date >= latest - 90) AS trailing_lag FROM (
  SELECT upper(cust_id) AS cust_id, doc_date, dso_days, max(doc_date) OVER (PARTITION BY upper(cust_id)) AS latest
  FROM c WHERE status = 'past' AND doc_date IS NOT NULL) GROUP BY cust_id
