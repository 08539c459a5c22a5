WITH RECURSIVE {{detail_ctes}}
SELECT week,
  sum(amount) FILTER (WHERE model_weekday = 'Monday') AS monday,
  sum(amount) FILTER (WHERE model_weekday = 'Tuesday') AS tuesday,
  sum(amount) FILTER (WHERE model_weekday = 'Wednesday') AS wednesday,
  sum(amount) FILTER (WHERE model_weekday = 'Thursday') AS thursday,
  sum(amount) FILTER (WHERE model_weekday = 'Friday') AS friday,
  sum(amount) FILTER (WHERE model_weekday = 'Saturday') AS saturday,
  sum(amount) FILTER (WHERE model_weekday = 'Sunday') AS sunday
FROM detail WHERE model_date IS NOT NULL GROUP BY week
