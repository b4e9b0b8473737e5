-- Ten largest client totals per tax type among kept 2023 rows.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY client_id, lower(tax_type) ORDER BY row_seq, landed_at) AS rn
    FROM tax_payments
    WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
  WHERE rn = 1),
totals AS (
  SELECT tax_type, client_id, CAST(sum(amount_cents) AS BIGINT) AS total_cents
  FROM kept WHERE client_id IS NOT NULL GROUP BY tax_type, client_id)
SELECT tax_type, CAST(rank AS INTEGER) AS rank, client_id, total_cents FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tax_type ORDER BY total_cents DESC NULLS LAST, client_id) AS rank
  FROM totals)
WHERE rank <= 10
