WITH RECURSIVE {{schedule_cte}}
SELECT unique_id, bfc, sfc, billing_customer_id, billing_name, cust_id, customer_name, lag, billing_day, capped_day,
  month_offset, amount, invoice_date, raw_pay_date, rolled_pay_date, pay_date
FROM schedule
