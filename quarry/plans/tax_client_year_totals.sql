-- Per client and year: kept cents by status, in total, and kept payments.
WITH kept AS (
  SELECT * FROM (
    SELECT *, CAST(year(payment_date) AS INTEGER) AS year, row_number() OVER (
      PARTITION BY year(payment_date), client_id, lower(tax_type) ORDER BY row_seq, landed_at) AS rn
    FROM tax_payments WHERE payment_date IS NOT NULL)
  WHERE rn = 1)
SELECT client_id, year, count(*) AS payments,
       CAST(sum(amount_cents) FILTER (WHERE status = 'F') AS BIGINT) AS f_cents,
       CAST(sum(amount_cents) FILTER (WHERE status = 'O') AS BIGINT) AS o_cents,
       CAST(sum(amount_cents) FILTER (WHERE status = 'P') AS BIGINT) AS p_cents,
       CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM kept GROUP BY client_id, year
