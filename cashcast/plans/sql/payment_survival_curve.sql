WITH c AS ({{clean_ledger}}),
r AS (
  SELECT company, cust_id, status = 'past' AND collection_date <= DATE '2024-07-28' AS paid,
    CASE WHEN status = 'past' AND collection_date <= DATE '2024-07-28' THEN greatest(collection_date - doc_date, 0)
         WHEN status = 'present' OR status = 'past' AND collection_date > DATE '2024-07-28' THEN DATE '2024-07-28' - doc_date END AS days
  FROM c WHERE doc_date <= DATE '2024-07-28'
),
steps AS (
  SELECT p.company, p.cust_id, p.days, p.paid,
    (SELECT count(*) FROM r WHERE r.company = p.company AND r.cust_id = p.cust_id AND r.days >= p.days) AS at_risk
  FROM (SELECT company, cust_id, days, count(*) AS paid FROM r WHERE paid AND days IS NOT NULL GROUP BY company, cust_id, days) p
)
SELECT company, cust_id, days, at_risk, paid,
  product(1 - paid / at_risk) OVER (PARTITION BY company, cust_id ORDER BY days) AS unpaid_share
FROM steps
