-- Location-day files that no ledger row points to.
WITH pointers AS (
  SELECT sensor_nodes_id, day, coalesce(key, json_extract_string(metadata, '$.Key')) AS p FROM export_logs
), split AS (
  SELECT sensor_nodes_id, day, CASE WHEN starts_with(p, 's3://') THEN regexp_extract(p, '^s3://([^/]*)', 1) ELSE 'open-sensor-archive' END AS bucket,
         CASE WHEN starts_with(p, 's3://') THEN regexp_replace(p, '^s3://[^/]*/?', '') ELSE p END AS obj
  FROM pointers
), pointed AS (
  SELECT sensor_nodes_id, day,
         CASE WHEN bucket = 'open-sensor-archive' THEN CASE WHEN regexp_matches(obj, '\.(csv|csv\.gz|parquet)$') THEN obj ELSE obj || '.csv.gz' END END AS obj
  FROM split
), files AS (
  SELECT key, size, CAST(regexp_extract(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$', 1) AS BIGINT) AS sensor_nodes_id,
         CAST(try_strptime(regexp_extract(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$', 2), '%Y%m%d') AS DATE) AS day
  FROM archive_objects WHERE regexp_matches(key, '(?:^|/)location-(\d+)-(\d{8})\.[^/]+$')
)
SELECT key, sensor_nodes_id, day, size,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pointed p WHERE p.sensor_nodes_id = f.sensor_nodes_id AND p.day = f.day) THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM pointed p JOIN archive_objects o ON o.key = p.obj AND o.size > 0
                         WHERE p.sensor_nodes_id = f.sensor_nodes_id AND p.day = f.day) THEN 'superseded'
            ELSE 'unlinked' END AS status
FROM files f WHERE NOT EXISTS (SELECT 1 FROM pointed p WHERE p.obj = f.key)
