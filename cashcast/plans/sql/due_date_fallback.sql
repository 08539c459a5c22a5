WITH c AS ({{clean_ledger}})
SELECT ref_nbr, cust_id, due_date, CAST(NULL AS DATE) AS fallback_date
FROM c WHERE status = 'present' AND DATE '2024-07-28' - doc_date <= 120
