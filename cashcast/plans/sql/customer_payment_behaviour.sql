WITH c AS ({{clean_ledger}}),
v AS (
  SELECT upper(cust_id) AS cust_id,
    count(*) FILTER (WHERE status = 'past') AS settled_rows,
    count(*) FILTER (WHERE status = 'present') AS open_rows,
    coalesce(sum(amount) FILTER (WHERE status = 'present'), 0) AS open_amount,
    count(DISTINCT customer_name) AS names
  FROM c GROUP BY 1
),
t AS (
  SELECT cust_id, avg(dso_days) FILTER (WHERE doc_date >= latest - 90) AS trailing_lag FROM (
    SELECT upper(cust_id) AS cust_id, doc_date, dso_days, max(doc_date) OVER (PARTITION BY upper(cust_id)) AS latest
    FROM c WHERE status = 'past' AND doc_date IS NOT NULL) GROUP BY cust_id
),
b AS (
  SELECT cust_id, avg(day(doc_date)) FILTER (WHERE doc_date >= latest - 90) AS billing_day FROM (
    SELECT upper(cust_id) AS cust_id, doc_date, max(doc_date) OVER (PARTITION BY upper(cust_id)) AS latest
    FROM c WHERE doc_date IS NOT NULL AND doc_date <= DATE '2024-06-30') GROUP BY cust_id
)
SELECT v.cust_id, settled_rows, open_rows, open_amount, names, t.trailing_lag, b.billing_day
FROM v LEFT JOIN t USING (cust_id) LEFT JOIN b USING (cust_id)
