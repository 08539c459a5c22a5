WITH c AS ({{clean_ledger}}),
per_day AS (
  SELECT customer_name, cust_id, dayname(collection_date) AS w, count(*) AS n
  FROM c WHERE status = 'past' AND doc_date IS NOT NULL AND collection_date IS NOT NULL
  GROUP BY ALL
)
SELECT customer_name, cust_id, list(w ORDER BY n DESC, w ASC) AS weekdays
FROM per_day GROUP BY ALL
