-- Raw and scaled feature vectors of valid tracks (scaled: divided by the sample standard deviation).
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
, sd AS (SELECT stddev_samp(CAST(acousticness AS DOUBLE)) AS s0, stddev_samp(CAST(danceability AS DOUBLE)) AS s1, stddev_samp(CAST(energy AS DOUBLE)) AS s2, stddev_samp(CAST(instrumentalness AS DOUBLE)) AS s3, stddev_samp(CAST(liveness AS DOUBLE)) AS s4, stddev_samp(CAST(loudness AS DOUBLE)) AS s5, stddev_samp(CAST(speechiness AS DOUBLE)) AS s6, stddev_samp(CAST(tempo AS DOUBLE)) AS s7, stddev_samp(CAST(valence AS DOUBLE)) AS s8, stddev_samp(CAST(duration_ms AS DOUBLE)) AS s9, stddev_samp(CAST(key AS DOUBLE)) AS s10, stddev_samp(CAST(mode AS DOUBLE)) AS s11, stddev_samp(CAST(explicit AS DOUBLE)) AS s12, stddev_samp(CAST(popularity AS DOUBLE)) AS s13, stddev_samp(CAST(year AS DOUBLE)) AS s14 FROM valid)
SELECT id, artists_song, [CAST(acousticness AS DOUBLE), CAST(danceability AS DOUBLE), CAST(energy AS DOUBLE), CAST(instrumentalness AS DOUBLE), CAST(liveness AS DOUBLE), CAST(loudness AS DOUBLE), CAST(speechiness AS DOUBLE), CAST(tempo AS DOUBLE), CAST(valence AS DOUBLE), CAST(duration_ms AS DOUBLE), CAST(key AS DOUBLE), CAST(mode AS DOUBLE), CAST(explicit AS DOUBLE), CAST(popularity AS DOUBLE), CAST(year AS DOUBLE)] AS features, [CASE WHEN s0 = 0 THEN 0.0 ELSE CAST(acousticness AS DOUBLE) / s0 END, CASE WHEN s1 = 0 THEN 0.0 ELSE CAST(danceability AS DOUBLE) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE CAST(energy AS DOUBLE) / s2 END, CASE WHEN s3 = 0 THEN 0.0 ELSE CAST(instrumentalness AS DOUBLE) / s3 END, CASE WHEN s4 = 0 THEN 0.0 ELSE CAST(liveness AS DOUBLE) / s4 END, CASE WHEN s5 = 0 THEN 0.0 ELSE CAST(loudness AS DOUBLE) / s5 END, CASE WHEN s6 = 0 THEN 0.0 ELSE CAST(speechiness AS DOUBLE) / s6 END, CASE WHEN s7 = 0 THEN 0.0 ELSE CAST(tempo AS DOUBLE) / s7 END, CASE WHEN s8 = 0 THEN 0.0 ELSE CAST(valence AS DOUBLE) / s8 END, CASE WHEN s9 = 0 THEN 0.0 ELSE CAST(duration_ms AS DOUBLE) / s9 END, CASE WHEN s10 = 0 THEN 0.0 ELSE CAST(key AS DOUBLE) / s10 END, CASE WHEN s11 = 0 THEN 0.0 ELSE CAST(mode AS DOUBLE) / s11 END, CASE WHEN s12 = 0 THEN 0.0 ELSE CAST(explicit AS DOUBLE) / s12 END, CASE WHEN s13 = 0 THEN 0.0 ELSE CAST(popularity AS DOUBLE) / s13 END, CASE WHEN s14 = 0 THEN 0.0 ELSE CAST(year AS DOUBLE) / s14 END] AS scaled FROM valid, sd
