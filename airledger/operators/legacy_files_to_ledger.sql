-- Legacy listed files matched to ledger rows by name.
WITH f AS (
  SELECT key, CAST(regexp_extract(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$', 1) AS BIGINT) AS sensor_nodes_id,
         CAST(try_strptime(regexp_extract(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$', 2), '%Y%m%d') AS DATE) AS day
  FROM archive_objects
  WHERE regexp_matches(key, '(?i)^records/csv\.gz/(country|provider)=')
    AND regexp_matches(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$')
)
SELECT f.key, f.sensor_nodes_id, f.day,
       coalesce(regexp_replace(l.key, '^s3://[^/]*/?', '') = f.key, false) AS in_ledger_key
FROM f JOIN export_logs l ON l.sensor_nodes_id = f.sensor_nodes_id AND l.day = f.day
WHERE f.day IS NOT NULL
