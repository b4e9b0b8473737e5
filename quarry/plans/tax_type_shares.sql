-- Kept 2023 cents per tax type and share of the grand total.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY client_id, lower(tax_type) ORDER BY row_seq, landed_at) AS rn
    FROM tax_payments
    WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
  WHERE rn = 1),
totals AS (SELECT tax_type, CAST(sum(amount_cents) AS BIGINT) AS total_cents FROM kept GROUP BY tax_type)
SELECT *, CAST(total_cents AS DOUBLE) / NULLIF(sum(total_cents) OVER (), 0) AS share FROM totals
