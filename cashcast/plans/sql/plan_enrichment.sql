WITH c AS ({{clean_ledger}}),
t AS (
  SELECT cust_id, avg(dso_days) FILTER (WHERE doc_date >= latest - 90) AS trailing_lag FROM (
    SELECT upper(cust_id) AS cust_id, doc_date, dso_days, max(doc_date) OVER (PARTITION BY upper(cust_id)) AS latest
    FROM c WHERE status = 'past' AND doc_date IS NOT NULL) GROUP BY cust_id
),
b AS (
  SELECT cust_id, avg(day(doc_date)) FILTER (WHERE doc_date >= latest - 90) AS billing_day FROM (
    SELECT upper(cust_id) AS cust_id, doc_date, max(doc_date) OVER (PARTITION BY upper(cust_id)) AS latest
    FROM c WHERE doc_date IS NOT NULL AND doc_date <= DATE '2024-06-30') GROUP BY cust_id
),
pm AS ({{plan_mapped}})
SELECT pm.unique_id, pm.bfc, pm.sfc, pm.billing_customer_id, pm.billing_name,
  pm.fcst_2024_07, pm.fcst_2024_08, pm.fcst_2024_09, pm.fcst_2024_10, pm.cust_id, pm.customer_name,
  coalesce(t.trailing_lag, 30.0) AS lag, coalesce(b.billing_day, 30.0) AS billing_day
FROM pm LEFT JOIN t ON pm.cust_id = t.cust_id LEFT JOIN b ON pm.cust_id = b.cust_id
