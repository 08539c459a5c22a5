WITH c AS ({{clean_ledger}})
SELECT cust_id, count(DISTINCT customer_name) AS names, count(DISTINCT company) AS companies, count(*) AS rows
FROM c GROUP BY cust_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT company) > 1
