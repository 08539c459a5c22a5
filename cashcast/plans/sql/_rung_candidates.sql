SELECT o.rid, r.rung, r.lag, o.doc_date + CAST(round_even(r.lag - 4, 0) AS INTEGER) AS d0, coalesce(p.prof, []) AS prof
FROM open_rows o
JOIN lad l ON l.company = o.company AND l.cust_id = o.cust_id
CROSS JOIN LATERAL (SELECT unnest(l.ladder) AS lag, generate_subscripts(l.ladder, 1) AS rung) r
LEFT JOIN prof p ON p.customer_name = o.customer_name AND p.cust_id = o.cust_id
