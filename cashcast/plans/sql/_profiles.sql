SELECT customer_name, cust_id, list(isodow(d) - 1 ORDER BY n DESC, dayname(d) ASC) AS prof
FROM (
  SELECT customer_name, cust_id, min(collection_date) AS d, count(*) AS n
  FROM c WHERE status = 'past' AND doc_date IS NOT NULL AND collection_date IS NOT NULL
  GROUP BY customer_name, cust_id, dayname(collection_date)
)
GROUP BY customer_name, cust_id
