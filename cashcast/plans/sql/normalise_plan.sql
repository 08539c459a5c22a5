SELECT CAST(unique_id AS VARCHAR) AS unique_id, bfc, sfc, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
  upper(billing_name) AS billing_name, fcst_2024_07, fcst_2024_08, fcst_2024_09, fcst_2024_10
FROM revenue_plan
