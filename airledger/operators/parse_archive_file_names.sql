-- Kind, node, day and layout of each listed key.
WITH k AS (
  SELECT key,
         regexp_matches(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$') AS is_loc,
         regexp_matches(key, 'measurements_v1_(\d{8})00_') AS is_v1,
         regexp_matches(key, 'measurements_v0_(\d{8})\d{6}_') AS is_v0
  FROM archive_objects
)
SELECT key,
       CASE WHEN is_loc THEN 'location_day' WHEN is_v1 OR is_v0 THEN 'dump' ELSE 'other' END AS kind,
       CASE WHEN is_loc THEN CAST(regexp_extract(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$', 1) AS BIGINT) END AS node,
       CAST(try_strptime(CASE WHEN is_loc THEN regexp_extract(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$', 2)
                              WHEN is_v1 THEN regexp_extract(key, 'measurements_v1_(\d{8})00_', 1)
                              WHEN is_v0 THEN regexp_extract(key, 'measurements_v0_(\d{8})\d{6}_', 1) END,
                         '%Y%m%d') AS DATE) AS day,
       CASE WHEN regexp_matches(key, '^records/(csv|csv\.gz|parquet)/locationid=') THEN 'current'
            WHEN regexp_matches(key, '(?i)^records/csv\.gz/(country|provider)=') THEN 'legacy' END AS layout
FROM k
