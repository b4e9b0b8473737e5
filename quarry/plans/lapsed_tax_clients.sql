-- Client and tax type pairs paid in 2022 but not in 2023.
WITH paid AS (
  SELECT DISTINCT client_id, tax_type AS raw_type, upper(trim(tax_type, ' ')) AS tax_type, status,
         payment_date, row_seq, amount_cents
  FROM tax_payments
  WHERE client_id IS NOT NULL AND tax_type IS NOT NULL
    AND payment_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31')
SELECT client_id, tax_type, max(payment_date) AS last_payment_date,
       CAST(sum(amount_cents) AS BIGINT) AS earlier_cents
FROM paid GROUP BY client_id, tax_type
HAVING max(payment_date) < DATE '2023-01-01'
