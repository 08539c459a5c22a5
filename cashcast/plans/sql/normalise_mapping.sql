SELECT CAST(unique_id AS VARCHAR) AS unique_id, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
  bfc, sfc, upper(billing_name) AS billing_name, upper(ext_ref) AS cust_id, upper(customer_name) AS customer_name
FROM customer_map
