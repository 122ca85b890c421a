-- Bucket and object key of each ledger key.
WITH k AS (
  SELECT sensor_nodes_id, day,
         CASE WHEN starts_with(key, 's3://') THEN regexp_extract(key, '^s3://([^/]*)', 1) ELSE 'open-sensor-archive' END AS bucket,
         CASE WHEN starts_with(key, 's3://') THEN regexp_replace(key, '^s3://[^/]*/?', '') ELSE key END AS obj
  FROM export_logs WHERE key IS NOT NULL
)
SELECT sensor_nodes_id, day, bucket,
       CASE WHEN obj LIKE '%.csv' OR obj LIKE '%.csv.gz' OR obj LIKE '%.parquet' THEN obj ELSE obj || '.csv.gz' END AS object_key
FROM k
