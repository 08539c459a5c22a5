WITH RECURSIVE {{schedule_cte}}, records AS ({{records}})
SELECT week, sum(amount) AS amount, min(pay_date) AS earliest_pay_date FROM records GROUP BY week
