-- First payment per (client_id, lower(tax_type)) over the whole table.
SELECT client_id, tax_type, status, payment_date, row_seq, amount_cents, landed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY client_id, lower(tax_type)
    ORDER BY row_seq NULLS LAST, landed_at NULLS LAST, client_id NULLS FIRST, tax_type NULLS FIRST,
             status NULLS FIRST, payment_date NULLS FIRST, amount_cents NULLS FIRST) AS rn
  FROM tax_payments)
WHERE rn = 1
