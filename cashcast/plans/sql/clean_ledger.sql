WITH c AS ({{clean_ledger}})
SELECT *,
  day(doc_date) AS doc_day, year(doc_date) AS doc_year, month(doc_date) AS doc_month, dayname(doc_date) AS doc_weekday,
  day(due_date) AS due_day, year(due_date) AS due_year, month(due_date) AS due_month, dayname(due_date) AS due_weekday,
  day(collection_date) AS collection_day, year(collection_date) AS collection_year,
  month(collection_date) AS collection_month, dayname(collection_date) AS collection_weekday,
  CAST(due_date - doc_date AS INTEGER) AS payment_terms,
  CAST(collection_date - doc_date AS INTEGER) AS derived_lag
FROM c
