WITH m AS (
  SELECT CAST(unique_id AS VARCHAR) AS unique_id, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
    bfc, sfc, upper(billing_name) AS billing_name, upper(ext_ref) AS cust_id FROM customer_map
),
p AS (
  SELECT CAST(unique_id AS VARCHAR) AS unique_id, bfc, sfc, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
    upper(billing_name) AS billing_name FROM revenue_plan
),
g AS (
  SELECT bfc, sfc, billing_customer_id, unique_id, billing_name, count(*) AS mapping_rows,
    count(DISTINCT cust_id) AS distinct_cust_ids
  FROM m GROUP BY ALL HAVING count(*) > 1
)
SELECT g.*, (SELECT count(*) FROM p WHERE p.bfc IS NOT DISTINCT FROM g.bfc AND p.sfc IS NOT DISTINCT FROM g.sfc
    AND p.billing_customer_id IS NOT DISTINCT FROM g.billing_customer_id
    AND p.unique_id IS NOT DISTINCT FROM g.unique_id AND p.billing_name = g.billing_name) AS plan_rows
FROM g
