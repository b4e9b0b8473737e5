-- 2023 payments landed on or after 2024-01-01, per tax type and landing month.
SELECT tax_type, CAST(date_trunc('month', landed_at) AS DATE) AS landing_month,
       count(*) AS late_rows, CAST(sum(amount_cents) AS BIGINT) AS late_cents
FROM tax_payments
WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
  AND landed_at >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY ALL
