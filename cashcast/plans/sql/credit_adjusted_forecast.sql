WITH RECURSIVE {{detail_ctes}},
credits AS (
  SELECT coalesce(upper(company), 'Not Available') AS company, coalesce(upper(cust_id), 'Not Available') AS cust_id, -sum(amount) AS credit
  FROM ledger WHERE amount < 0 AND status = 'present' GROUP BY 1, 2
),
invoices AS (
  SELECT week, amount, company, cust_id,
    sum(amount) OVER (PARTITION BY company, cust_id ORDER BY final_date, amount, ref_nbr ROWS UNBOUNDED PRECEDING) - amount AS before
  FROM detail WHERE final_date IS NOT NULL
),
used AS (
  SELECT week, amount, greatest(least(amount, coalesce(credit, 0) - before), 0) AS credit FROM invoices LEFT JOIN credits USING (company, cust_id)
),
rows AS (
  SELECT week, sum(amount) AS gross, sum(credit) AS credit FROM used GROUP BY week
  UNION ALL
  SELECT NULL, 0, (SELECT coalesce(sum(credit), 0) FROM credits) - (SELECT coalesce(sum(credit), 0) FROM used)
)
SELECT week, gross AS gross_amount, credit AS credit_amount, gross - credit AS net_amount FROM rows WHERE week IS NOT NULL OR credit > 0
