SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_type,
  doc_date, collection_date, due_date, amount, status, dso_days, extracted_at,
  day(doc_date) AS doc_day, year(doc_date) AS doc_year, month(doc_date) AS doc_month, dayname(doc_date) AS doc_weekday,
  day(due_date) AS due_day, year(due_date) AS due_year, month(due_date) AS due_month, dayname(due_date) AS due_weekday,
  day(collection_date) AS collection_day, year(collection_date) AS collection_year,
  month(collection_date) AS collection_month, dayname(collection_date) AS collection_weekday,
  CAST(due_date - doc_date AS INTEGER) AS payment_terms, CAST(collection_date - doc_date AS INTEGER) AS derived_lag,
  CAST(DATE '2024-07-28' - doc_date AS INTEGER) AS age,
  predicted_date AS model_date, dayname(predicted_date) AS model_weekday, CAST(NULL AS DATE) AS fallback_date,
  predicted_date IS NULL AS missing, predicted_date AS final_date,
  CAST(predicted_date - DATE '2024-07-28' AS INTEGER) AS days_ahead,
  CAST(floor((predicted_date - DATE '2024-07-28' - 1) / 7) + 1 AS INTEGER) AS week
FROM dated
