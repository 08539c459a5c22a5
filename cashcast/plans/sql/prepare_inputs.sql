WITH c AS ({{clean_ledger}}),
paid AS (
  SELECT customer_name, cust_id, dayname(collection_date) AS collection_weekday
  FROM c WHERE status = 'past' AND doc_date IS NOT NULL AND collection_date IS NOT NULL
),
per_day AS (
  SELECT customer_name, cust_id, collection_weekday, count(*) AS weekday_count
  FROM paid GROUP BY ALL
)
SELECT customer_name, cust_id, collection_weekday, weekday_count,
  sum(weekday_count) OVER (PARTITION BY customer_name, cust_id) AS total_count,
  weekday_count / sum(weekday_count) OVER (PARTITION BY customer_name, cust_id) AS share
FROM per_day
