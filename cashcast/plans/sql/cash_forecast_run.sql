WITH RECURSIVE {{detail_ctes}}, {{plan_schedule_ctes}}, records AS ({{records}})
SELECT 'receivables' AS source, week, sum(amount) AS amount, min(final_date) AS earliest_date
FROM detail WHERE week IS NOT NULL GROUP BY week
UNION ALL
SELECT 'plan', week, sum(amount), min(pay_date) FROM records GROUP BY week
