c AS ({{clean_ledger}}),
cal AS ({{calendar}}),
hist AS ({{hist}}),
lad AS ({{ladders}}),
prof AS ({{profiles}}),
open_rows AS (
  SELECT row_number() OVER () AS rid, c.* FROM c
  WHERE status = 'present' AND DATE '2024-07-28' - doc_date <= 120
)
