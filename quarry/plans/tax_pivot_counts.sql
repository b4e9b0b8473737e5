-- Kept 2023 rows counted per tax type and status; empty cells null.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY client_id, lower(tax_type) ORDER BY row_seq, landed_at) AS rn
    FROM tax_payments
    WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
  WHERE rn = 1)
SELECT tax_type,
       NULLIF(count(*) FILTER (WHERE status = 'F'), 0) AS f,
       NULLIF(count(*) FILTER (WHERE status = 'O'), 0) AS o,
       NULLIF(count(*) FILTER (WHERE status = 'P'), 0) AS p,
       count(*) AS total
FROM kept GROUP BY tax_type
