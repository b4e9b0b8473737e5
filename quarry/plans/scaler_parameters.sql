-- Count, mean and sample standard deviation of each feature over valid tracks.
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
, params AS (
SELECT 'acousticness' AS feature, 0 AS position, count(*) AS n, avg(CAST(acousticness AS DOUBLE)) AS mean,
       stddev_samp(CAST(acousticness AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'danceability' AS feature, 1 AS position, count(*) AS n, avg(CAST(danceability AS DOUBLE)) AS mean,
       stddev_samp(CAST(danceability AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'energy' AS feature, 2 AS position, count(*) AS n, avg(CAST(energy AS DOUBLE)) AS mean,
       stddev_samp(CAST(energy AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'instrumentalness' AS feature, 3 AS position, count(*) AS n, avg(CAST(instrumentalness AS DOUBLE)) AS mean,
       stddev_samp(CAST(instrumentalness AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'liveness' AS feature, 4 AS position, count(*) AS n, avg(CAST(liveness AS DOUBLE)) AS mean,
       stddev_samp(CAST(liveness AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'loudness' AS feature, 5 AS position, count(*) AS n, avg(CAST(loudness AS DOUBLE)) AS mean,
       stddev_samp(CAST(loudness AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'speechiness' AS feature, 6 AS position, count(*) AS n, avg(CAST(speechiness AS DOUBLE)) AS mean,
       stddev_samp(CAST(speechiness AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'tempo' AS feature, 7 AS position, count(*) AS n, avg(CAST(tempo AS DOUBLE)) AS mean,
       stddev_samp(CAST(tempo AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'valence' AS feature, 8 AS position, count(*) AS n, avg(CAST(valence AS DOUBLE)) AS mean,
       stddev_samp(CAST(valence AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'duration_ms' AS feature, 9 AS position, count(*) AS n, avg(CAST(duration_ms AS DOUBLE)) AS mean,
       stddev_samp(CAST(duration_ms AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'key' AS feature, 10 AS position, count(*) AS n, avg(CAST(key AS DOUBLE)) AS mean,
       stddev_samp(CAST(key AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'mode' AS feature, 11 AS position, count(*) AS n, avg(CAST(mode AS DOUBLE)) AS mean,
       stddev_samp(CAST(mode AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'explicit' AS feature, 12 AS position, count(*) AS n, avg(CAST(explicit AS DOUBLE)) AS mean,
       stddev_samp(CAST(explicit AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'popularity' AS feature, 13 AS position, count(*) AS n, avg(CAST(popularity AS DOUBLE)) AS mean,
       stddev_samp(CAST(popularity AS DOUBLE)) AS stddev FROM valid
UNION ALL
SELECT 'year' AS feature, 14 AS position, count(*) AS n, avg(CAST(year AS DOUBLE)) AS mean,
       stddev_samp(CAST(year AS DOUBLE)) AS stddev FROM valid)
SELECT feature, position, n, mean, stddev,
       CASE WHEN stddev = 0 THEN 0.0 ELSE 1.0 / stddev END AS scale_factor FROM params
