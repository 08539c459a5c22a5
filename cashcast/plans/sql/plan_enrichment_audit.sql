WITH c AS ({{clean_ledger}}),
t AS ({{trailing}}),
b AS ({{billing}}),
p AS (
  SELECT CAST(unique_id AS VARCHAR) AS unique_id, bfc, sfc, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
    upper(billing_name) AS billing_name FROM revenue_plan
),
m AS (
  SELECT CAST(unique_id AS VARCHAR) AS unique_id, CAST(billing_customer_id AS VARCHAR) AS billing_customer_id,
    bfc, sfc, upper(billing_name) AS billing_name, upper(ext_ref) AS cust_id FROM customer_map
),
matched AS (
  SELECT p.*, m.cust_id AS m_cust, m.unique_id IS NOT NULL OR m.billing_name IS NOT NULL AS hit, t.trailing_lag, b.billing_day,
    row_number() OVER () AS dummy
  FROM (SELECT *, row_number() OVER () AS pid FROM p) p
  LEFT JOIN m ON p.bfc IS NOT DISTINCT FROM m.bfc AND p.sfc IS NOT DISTINCT FROM m.sfc
    AND p.billing_customer_id IS NOT DISTINCT FROM m.billing_customer_id
    AND p.unique_id IS NOT DISTINCT FROM m.unique_id AND p.billing_name = m.billing_name
  LEFT JOIN t ON t.cust_id = m.cust_id LEFT JOIN b ON b.cust_id = m.cust_id
)
SELECT unique_id, bfc, sfc, billing_customer_id, billing_name,
  count(*) FILTER (WHERE hit) AS matches,
  coalesce(bool_or(contains(m_cust, 'TBD')) FILTER (WHERE hit), false) AS placeholder,
  coalesce(bool_or(trailing_lag IS NOT NULL) FILTER (WHERE hit), false) AS lag_from_history,
  coalesce(bool_or(billing_day IS NOT NULL) FILTER (WHERE hit), false) AS day_from_history
FROM matched GROUP BY pid, unique_id, bfc, sfc, billing_customer_id, billing_name
