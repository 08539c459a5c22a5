WITH cal AS ({{calendar}})
SELECT * FROM cal WHERE calendar_date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
