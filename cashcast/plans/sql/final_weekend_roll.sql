WITH RECURSIVE {{detail_ctes}},
r AS (
  SELECT ref_nbr, cust_id, final_date,
    CASE WHEN isodow(final_date) >= 6 THEN final_date + CAST(8 - isodow(final_date) AS INTEGER) ELSE final_date END AS rolled_date
  FROM detail
)
SELECT *, CAST(rolled_date - DATE '2024-07-28' AS INTEGER) AS days_ahead,
  CAST(floor((rolled_date - DATE '2024-07-28' - 1) / 7) + 1 AS INTEGER) AS week
FROM r
