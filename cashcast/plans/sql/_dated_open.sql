SELECT o.*, (
    SELECT s.d FROM snapped s WHERE s.rid = o.rid AND s.d > DATE '2024-07-28' ORDER BY s.rung LIMIT 1
  ) AS predicted_date
FROM open_rows o
