SELECT company, cust_id, CAST(dso_days AS DOUBLE) AS v
FROM c WHERE status = 'past' AND collection_date >= DATE '2024-01-01' AND dso_days IS NOT NULL
