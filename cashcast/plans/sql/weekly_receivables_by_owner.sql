WITH RECURSIVE {{detail_ctes}}
SELECT company, bu_leader, collection_agent, week, sum(amount) AS amount, count(*) AS invoices
FROM detail WHERE week IS NOT NULL GROUP BY ALL
