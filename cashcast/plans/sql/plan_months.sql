WITH pm AS ({{plan_mapped}})
SELECT unique_id, bfc, sfc, billing_customer_id, billing_name, cust_id, customer_name,
  k AS month_offset, label AS month_label,
  CASE k WHEN 0 THEN fcst_2024_07 WHEN 1 THEN fcst_2024_08 WHEN 2 THEN fcst_2024_09 ELSE fcst_2024_10 END AS amount
FROM pm, (VALUES (0, 'fcst_2024_07'), (1, 'fcst_2024_08'), (2, 'fcst_2024_09'), (3, 'fcst_2024_10')) AS m(k, label)
