-- Every ledger key against the listing.
WITH k AS (
  SELECT sensor_nodes_id, day, key, CASE WHEN regexp_replace(key, '^s3://open-sensor-archive/', '') SIMILAR TO '.*\.(csv|csv\.gz|parquet)'
            THEN regexp_replace(key, '^s3://open-sensor-archive/', '')
            ELSE regexp_replace(key, '^s3://open-sensor-archive/', '') || '.csv.gz' END AS object_key
  FROM export_logs WHERE key IS NOT NULL AND key <> 's3://None/None'
)
SELECT k.sensor_nodes_id, k.day, k.object_key,
       CASE WHEN a.key IS NULL THEN 'missing' WHEN coalesce(list_filter(grants, lambda g: g.uri = 'group/AllUsers')[1].permission = 'READ', false) THEN 'ok' ELSE 'not_public' END AS status,
       a.size
FROM k LEFT JOIN archive_objects a ON a.key = k.object_key AND NOT starts_with(k.object_key, 's3://')
