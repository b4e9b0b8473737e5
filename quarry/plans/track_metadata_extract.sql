-- The latest document per track id, decoded.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM track_docs),
latest AS (
  SELECT id, body,
         CASE WHEN body IS NULL THEN 'missing'
              WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'malformed'
              ELSE 'ok' END AS status
  FROM ranked WHERE rn = 1)
SELECT id, status,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.name') END AS name,
       CAST(CASE WHEN status = 'ok' AND json_type(json_extract(body, '$.album.images')) = 'ARRAY'
                 THEN json_array_length(json_extract(body, '$.album.images')) ELSE 0 END AS INTEGER) AS image_count,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.album.images[1].url') END AS cover_url
FROM latest
