SELECT cust_id, avg(day(doc_date)) FILTER (WHERE doc_date >= latest - 90) AS billing_day FROM (
  SELECT upper(cust_id) AS cust_id, doc_date, max(doc_date) OVER (PARTITION BY upper(cust_id)) AS latest
  FROM c WHERE doc_date IS NOT NULL AND doc_date <= DATE '2024-06-30') GROUP BY cust_id
