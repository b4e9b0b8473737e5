-- Kept 2023 cents per month, tax type and status.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY client_id, lower(tax_type) ORDER BY row_seq, landed_at) AS rn
    FROM tax_payments
    WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
  WHERE rn = 1)
SELECT CAST(month(payment_date) AS INTEGER) AS month, tax_type,
       CAST(sum(amount_cents) FILTER (WHERE status = 'F') AS BIGINT) AS f_cents,
       CAST(sum(amount_cents) FILTER (WHERE status = 'O') AS BIGINT) AS o_cents,
       CAST(sum(amount_cents) FILTER (WHERE status = 'P') AS BIGINT) AS p_cents,
       CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM kept GROUP BY ALL
