WITH c AS ({{clean_ledger}}),
h AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE kind IN ('federal', 'observed'))
SELECT due_date, due_date IN (SELECT holiday_date FROM h) AS is_holiday, count(*) AS rows
FROM c WHERE due_date IS NOT NULL GROUP BY due_date
