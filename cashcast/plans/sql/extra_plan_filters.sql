WITH RECURSIVE {{schedule_cte}}
SELECT invoice_date, amount, pay_date, customer_name, cust_id, bfc, sfc, billing_customer_id, unique_id, month_offset,
  CAST(pay_date - DATE '2024-07-28' AS INTEGER) AS days_ahead,
  CAST(floor((pay_date - DATE '2024-07-28' - 1) / 7) + 1 AS INTEGER) AS week
FROM schedule
WHERE amount > 0 AND cust_id IS NOT NULL AND NOT contains(cust_id, 'TBD') AND NOT contains(cust_id, 'NAN')
  AND invoice_date > DATE '2024-07-28' AND invoice_date > (SELECT max(doc_date) FROM c)
