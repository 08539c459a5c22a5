WITH c AS ({{clean_ledger}}),
p AS (
  SELECT customer_name, cust_id, dayname(collection_date) AS w, CAST(collection_date - doc_date AS BIGINT) AS lag
  FROM c WHERE status = 'past'
)
SELECT customer_name, cust_id, w AS collection_weekday, count(lag) AS lag_count, sum(lag) AS lag_sum, avg(lag) AS lag_mean
FROM p WHERE w IS NOT NULL GROUP BY ALL
UNION ALL
SELECT customer_name, cust_id, 'ALL', count(lag), sum(lag), avg(lag) FROM p GROUP BY customer_name, cust_id
