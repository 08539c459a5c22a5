WITH c AS ({{clean_ledger}})
SELECT ref_nbr, cust_id, doc_date, collection_date, dso_days,
  CAST(collection_date - doc_date AS INTEGER) AS derived_lag,
  dso_days - (collection_date - doc_date) AS difference
FROM c
WHERE status = 'past' AND dso_days IS NOT NULL AND collection_date IS NOT NULL AND doc_date IS NOT NULL
  AND dso_days <> (collection_date - doc_date)
