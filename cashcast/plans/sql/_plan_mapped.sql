SELECT p.*, m.cust_id, m.customer_name
FROM (SELECT CAST(unique_id AS VARCHAR) AS unique_id, bfc, sfc, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
        upper(billing_name) AS billing_name, fcst_2024_07, fcst_2024_08, fcst_2024_09, fcst_2024_10 FROM revenue_plan) p
LEFT JOIN (SELECT CAST(unique_id AS VARCHAR) AS unique_id, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
        bfc, sfc, upper(billing_name) AS billing_name, upper(ext_ref) AS cust_id, upper(customer_name) AS customer_name
      FROM customer_map) m
  ON p.bfc IS NOT DISTINCT FROM m.bfc AND p.sfc IS NOT DISTINCT FROM m.sfc
  AND p.billing_customer_id IS NOT DISTINCT FROM m.billing_customer_id
  AND p.unique_id IS NOT DISTINCT FROM m.unique_id AND p.billing_name = m.billing_name
