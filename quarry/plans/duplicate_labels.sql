-- Labels carried by two or more valid ids.
WITH rows AS (SELECT DISTINCT * FROM tracks),
checked AS (
  SELECT *, CASE WHEN acousticness IS NULL OR danceability IS NULL OR energy IS NULL OR instrumentalness IS NULL OR liveness IS NULL OR loudness IS NULL OR speechiness IS NULL OR tempo IS NULL OR valence IS NULL OR duration_ms IS NULL OR key IS NULL OR mode IS NULL OR explicit IS NULL OR popularity IS NULL OR year IS NULL THEN 'null_feature'
                 WHEN isnan(CAST(acousticness AS DOUBLE)) OR isnan(CAST(danceability AS DOUBLE)) OR isnan(CAST(energy AS DOUBLE)) OR isnan(CAST(instrumentalness AS DOUBLE)) OR isnan(CAST(liveness AS DOUBLE)) OR isnan(CAST(loudness AS DOUBLE)) OR isnan(CAST(speechiness AS DOUBLE)) OR isnan(CAST(tempo AS DOUBLE)) OR isnan(CAST(valence AS DOUBLE)) OR isnan(CAST(duration_ms AS DOUBLE)) OR isnan(CAST(key AS DOUBLE)) OR isnan(CAST(mode AS DOUBLE)) OR isnan(CAST(explicit AS DOUBLE)) OR isnan(CAST(popularity AS DOUBLE)) OR isnan(CAST(year AS DOUBLE)) THEN 'nan_feature' END AS feature_reason
  FROM rows),
fit AS (SELECT id, count(*) AS fit_rows FROM checked WHERE feature_reason IS NULL GROUP BY id),
verdict AS (
  SELECT c.*, coalesce(feature_reason, CASE WHEN fit.fit_rows > 1 THEN 'conflicting_id' END) AS reason
  FROM checked c LEFT JOIN fit USING (id)),
valid AS (SELECT * FROM verdict WHERE reason IS NULL)
SELECT artists_song, CAST(count(*) AS INTEGER) AS n_ids, list_sort(list(id)) AS ids, min(id) AS resolved_id
FROM valid GROUP BY artists_song HAVING count(*) >= 2
