WITH RECURSIVE {{schedule_cte}}, records AS ({{records}}), mapped AS ({{plan_mapped}}), cl AS ({{clean_ledger}}),
parts AS (
  SELECT upper(cust_id) AS cust_id, 'planned' AS part, CASE WHEN fcst_2024_07 > 0 THEN fcst_2024_07 END AS amount FROM mapped
  UNION ALL SELECT upper(cust_id), 'billed', amount FROM cl WHERE doc_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-28'
  UNION ALL SELECT upper(cust_id), 'expected', amount FROM records WHERE month_offset = 0
),
sums AS (
  SELECT cust_id, coalesce(sum(amount) FILTER (WHERE part = 'planned'), 0) AS planned,
    coalesce(sum(amount) FILTER (WHERE part = 'billed'), 0) AS billed,
    coalesce(sum(amount) FILTER (WHERE part = 'expected'), 0) AS still_expected
  FROM parts GROUP BY cust_id
)
SELECT *, planned - billed - still_expected AS gap FROM sums
