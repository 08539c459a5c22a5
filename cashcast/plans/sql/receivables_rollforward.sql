WITH v AS (
  SELECT line_id, upper(last_value(company) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company,
    date_trunc('month', extracted_at AT TIME ZONE 'UTC')::DATE AS month,
    coalesce(status = 'present', false) AS is_open, lag(coalesce(status = 'present', false)) OVER w AS was_open,
    CASE WHEN status = 'present' THEN coalesce(amount, 0) ELSE 0 END AS balance,
    lag(CASE WHEN status = 'present' THEN coalesce(amount, 0) ELSE 0 END, 1, 0) OVER w AS before
  FROM ledger_versions
  WINDOW w AS (PARTITION BY line_id ORDER BY extracted_at, amount NULLS FIRST, status NULLS FIRST, company NULLS FIRST)
),
moved AS (
  SELECT company, month,
    sum(balance - before) FILTER (was_open IS NULL) AS invoiced,
    -sum(balance - before) FILTER (was_open AND NOT is_open) AS collected,
    sum(balance - before) FILTER (NOT was_open AND is_open) AS reopened,
    sum(balance - before) FILTER (was_open = is_open) AS adjusted
  FROM v GROUP BY company, month
),
months AS (
  SELECT company, unnest(generate_series(min(month), (SELECT max(month) FROM v), INTERVAL 1 MONTH))::DATE AS month
  FROM moved GROUP BY company
),
filled AS (
  SELECT m.company, m.month, coalesce(invoiced, 0) AS invoiced, coalesce(collected, 0) AS collected,
    coalesce(reopened, 0) AS reopened, coalesce(adjusted, 0) AS adjusted
  FROM months m LEFT JOIN moved d ON m.company IS NOT DISTINCT FROM d.company AND m.month = d.month
)
SELECT company, month,
  sum(invoiced - collected + reopened + adjusted) OVER w - (invoiced - collected + reopened + adjusted) AS opening,
  invoiced, collected, reopened, adjusted,
  sum(invoiced - collected + reopened + adjusted) OVER w AS closing
FROM filled WINDOW w AS (PARTITION BY company ORDER BY month)
