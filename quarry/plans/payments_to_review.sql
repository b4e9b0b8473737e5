WITH paid AS (
  SELECT DISTINCT client_id, upper(trim(tax_type)) AS tax_type, status, payment_date, row_seq, amount_cents
  FROM tax_payments
  WHERE client_id IS NOT NULL AND tax_type IS NOT NULL AND payment_date IS NOT NULL AND amount_cents > 0
), typical AS (
  SELECT client_id, tax_type, median(amount_cents)::DOUBLE AS typical_cents FROM paid GROUP BY ALL
), doubles AS (
  SELECT p.client_id, p.tax_type, p.amount_cents, p.payment_date, p.row_seq,
    arg_max(q.row_seq, (q.payment_date, q.row_seq)) AS double_of
  FROM (SELECT DISTINCT * EXCLUDE (status) FROM paid) p JOIN paid q USING (client_id, tax_type, amount_cents)
  WHERE (q.payment_date, q.row_seq) < (p.payment_date, p.row_seq) AND q.payment_date >= p.payment_date - 7
  GROUP BY ALL
)
SELECT row_seq, client_id, tax_type, payment_date, amount_cents, double_of, typical_cents,
  amount_cents >= 100 * typical_cents AS too_large
FROM paid JOIN typical USING (client_id, tax_type)
LEFT JOIN doubles USING (client_id, tax_type, amount_cents, payment_date, row_seq)
WHERE double_of IS NOT NULL OR amount_cents >= 100 * typical_cents
