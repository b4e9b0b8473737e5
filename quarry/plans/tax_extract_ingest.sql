-- Typed payment rows of every export line that parses.
WITH lines AS (SELECT DISTINCT ON (file_id, line_no) * FROM tax_export_lines),
t AS (SELECT file_id, line_no, line, regexp_replace(line, '\r$', '') AS text FROM lines),
f AS (
  SELECT *, string_split(text, chr(9)) AS parts FROM t
  WHERE text <> '' AND text <> concat_ws(chr(9), 'CLIENT_ID', 'TAX_TYPE', 'STATUS', 'PAYMENT_DATE', 'ROW_SEQ', 'AMOUNT')),
g AS (
  SELECT *, len(parts) AS n,
         NULLIF(parts[1], '') AS c1, NULLIF(parts[2], '') AS c2, NULLIF(parts[3], '') AS c3,
         NULLIF(parts[4], '') AS c4, NULLIF(parts[5], '') AS c5, NULLIF(parts[6], '') AS c6
  FROM f),
checked AS (
  SELECT *,
    CASE WHEN n <> 6 THEN 'field_count'
         WHEN c1 IS NOT NULL AND (NOT regexp_full_match(c1, '[+-]?[0-9]+') OR TRY_CAST(c1 AS BIGINT) IS NULL) THEN 'bad_client_id'
         WHEN c4 IS NOT NULL AND (NOT regexp_full_match(c4, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(c4 AS DATE) IS NULL) THEN 'bad_date'
         WHEN c5 IS NULL OR NOT regexp_full_match(c5, '[+-]?[0-9]+') OR TRY_CAST(c5 AS BIGINT) IS NULL THEN 'bad_row_seq'
         WHEN c6 IS NOT NULL AND NOT regexp_full_match(c6, '-?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_amount'
    END AS reason
  FROM g),
parsed AS (
  SELECT file_id, line_no, CAST(c1 AS BIGINT) AS client_id, c2 AS tax_type, c3 AS status,
         CAST(c4 AS DATE) AS payment_date, CAST(c5 AS BIGINT) AS row_seq,
         CAST(CAST(c6 AS DECIMAL(38, 2)) * 100 AS BIGINT) AS amount_cents
  FROM checked WHERE reason IS NULL)
SELECT * FROM parsed
