-- Rows the report cannot use, with the first failing check.
SELECT row_seq, landed_at, reason FROM (
  SELECT row_seq, landed_at,
         CASE WHEN payment_date IS NULL THEN 'no_date'
              WHEN tax_type IS NULL OR trim(tax_type) = '' THEN 'no_tax_type'
              WHEN status IS NULL OR status NOT IN ('F', 'O', 'P') THEN 'bad_status'
              WHEN amount_cents IS NULL THEN 'no_amount' END AS reason
  FROM tax_payments)
WHERE reason IS NOT NULL
