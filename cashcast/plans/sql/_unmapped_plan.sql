WITH p AS (
  SELECT CAST(unique_id AS VARCHAR) AS unique_id, bfc, sfc, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
    upper(billing_name) AS billing_name, fcst_2024_07, fcst_2024_08, fcst_2024_09, fcst_2024_10 FROM revenue_plan
),
m AS (
  SELECT CAST(unique_id AS VARCHAR) AS unique_id, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
    bfc, sfc, upper(billing_name) AS billing_name FROM customer_map
)
SELECT p.*,
  CAST(coalesce(CASE WHEN fcst_2024_07 > 0 THEN fcst_2024_07 END, 0) + coalesce(CASE WHEN fcst_2024_08 > 0 THEN fcst_2024_08 END, 0)
     + coalesce(CASE WHEN fcst_2024_09 > 0 THEN fcst_2024_09 END, 0) + coalesce(CASE WHEN fcst_2024_10 > 0 THEN fcst_2024_10 END, 0)
     AS DECIMAL(18, 2)) AS planned_total
FROM p WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE p.bfc IS NOT DISTINCT FROM m.bfc AND p.sfc IS NOT DISTINCT FROM m.sfc
    AND p.billing_customer_id IS NOT DISTINCT FROM m.billing_customer_id
    AND p.unique_id IS NOT DISTINCT FROM m.unique_id AND p.billing_name = m.billing_name)
