-- Distinct ok records over all six fields.
WITH landed AS (SELECT DISTINCT * FROM quote_responses),
parsed AS (
  SELECT fetch_id, upper(trim(symbol)) AS symbol, fetched_at, body, error,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
              THEN body::JSON END AS doc
  FROM landed),
leaves AS (
  SELECT *,
    json_extract(doc, '$.quote') AS q,
    json_extract_string(doc, '$.quote.regularMarketPrice') AS l_price,
    json_extract_string(doc, '$.quote.regularMarketChangePercent') AS l_var,
    json_extract_string(doc, '$.quote.dividendsInfo.dividendsPerShare.raw') AS l_div,
    json_extract_string(doc, '$.quote.marketCap.raw') AS l_cap,
    json_extract_string(doc, '$.quote.regularMarketVolume.raw') AS l_vol,
    json_extract(doc, '$.quote.dividendsInfo') AS w1,
    json_extract(doc, '$.quote.dividendsInfo.dividendsPerShare') AS w2,
    json_extract(doc, '$.quote.marketCap') AS w3,
    json_extract(doc, '$.quote.regularMarketVolume') AS w4
  FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN error IS NOT NULL THEN 'fetch_error'
         WHEN body IS NULL THEN 'not_found'
         WHEN doc IS NULL THEN 'malformed'
         WHEN (l_price IS NOT NULL AND NOT regexp_full_match(l_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           OR (l_var IS NOT NULL AND NOT regexp_full_match(l_var, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           OR (l_div IS NOT NULL AND NOT regexp_full_match(l_div, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           OR (l_cap IS NOT NULL AND NOT regexp_full_match(l_cap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           OR (l_vol IS NOT NULL AND NOT regexp_full_match(l_vol, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           THEN 'malformed'
         WHEN q IS NULL OR json_type(q) = 'NULL' THEN 'not_found'
         WHEN w1 IS NULL OR json_type(w1) = 'NULL' OR w2 IS NULL OR json_type(w2) = 'NULL'
           OR w3 IS NULL OR json_type(w3) = 'NULL' OR w4 IS NULL OR json_type(w4) = 'NULL' THEN 'incomplete'
         ELSE 'ok' END AS status
  FROM leaves),
history AS (
  SELECT fetch_id, symbol, fetched_at, status,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(l_price AS DOUBLE), 0.0) END AS price,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(l_var AS DOUBLE), 0.0) END AS daily_variation,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(l_div AS DOUBLE), 0.0) END AS dividends,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(l_cap AS DOUBLE), 0.0) END AS market_cap,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(l_vol AS DOUBLE), 0.0) END AS trading_volume
  FROM classified)
SELECT symbol, price, daily_variation, dividends, market_cap, trading_volume, count(*) AS n_fetches, min(fetch_id) AS first_fetch_id
FROM history WHERE status = 'ok' GROUP BY ALL
