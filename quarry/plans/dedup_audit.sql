-- In-period rows removed by the dedup, each with the kept row of its key.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY client_id, lower(tax_type)
    ORDER BY row_seq NULLS LAST, landed_at NULLS LAST, client_id NULLS FIRST, tax_type NULLS FIRST,
             status NULLS FIRST, payment_date NULLS FIRST, amount_cents NULLS FIRST) AS rn
  FROM tax_payments
  WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.row_seq, r.client_id, r.tax_type, r.landed_at, k.row_seq AS kept_row_seq,
       (r.client_id IS NOT DISTINCT FROM k.client_id AND r.tax_type IS NOT DISTINCT FROM k.tax_type
        AND r.status IS NOT DISTINCT FROM k.status AND r.payment_date IS NOT DISTINCT FROM k.payment_date
        AND r.row_seq IS NOT DISTINCT FROM k.row_seq
        AND r.amount_cents IS NOT DISTINCT FROM k.amount_cents) AS same_content
FROM ranked r JOIN kept k
  ON r.client_id IS NOT DISTINCT FROM k.client_id AND lower(r.tax_type) IS NOT DISTINCT FROM lower(k.tax_type)
WHERE r.rn > 1
