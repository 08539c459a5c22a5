SELECT calendar_date, weekday, day_type, is_business,
  CASE WHEN is_business THEN calendar_date
       WHEN isodow(calendar_date) = 6 AND b1 THEN calendar_date - 1
       WHEN isodow(calendar_date) = 6 AND b2 THEN calendar_date - 2
       WHEN isodow(calendar_date) = 5 AND b1 THEN calendar_date - 1
       ELSE next_after END AS adjusted_date
FROM (
  SELECT *, day_type IS NULL AS is_business,
    lag(day_type IS NULL, 1) OVER (ORDER BY calendar_date) AS b1,
    lag(day_type IS NULL, 2) OVER (ORDER BY calendar_date) AS b2,
    min(CASE WHEN day_type IS NULL THEN calendar_date END)
      OVER (ORDER BY calendar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_after
  FROM (
    SELECT calendar_date, dayname(calendar_date) AS weekday,
      CASE WHEN isodow(calendar_date) = 6 THEN 'Saturday' WHEN isodow(calendar_date) = 7 THEN 'Sunday'
           WHEN calendar_date IN (SELECT holiday_date FROM holiday_calendar WHERE kind IN ('federal', 'observed'))
           THEN 'Holiday' END AS day_type
    FROM (SELECT CAST(x AS DATE) AS calendar_date
          FROM generate_series(TIMESTAMP '2021-11-01', TIMESTAMP '2027-03-01', INTERVAL 1 DAY) t(x))
  )
)
