WITH RECURSIVE {{detail_ctes}}, {{plan_schedule_ctes}}, records AS ({{records}}),
both_sources AS (
  SELECT final_date AS cash_date, amount AS r, CAST(0 AS DECIMAL(18, 2)) AS p FROM detail WHERE final_date IS NOT NULL
  UNION ALL SELECT pay_date, CAST(0 AS DECIMAL(18, 2)), amount FROM records
)
SELECT cash_date, sum(r) AS receivables_amount, sum(p) AS plan_amount FROM both_sources GROUP BY cash_date
