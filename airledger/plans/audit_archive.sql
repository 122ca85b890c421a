-- The first ten check candidates classified against the listing.
WITH c AS (
  SELECT * FROM (
    SELECT sensor_nodes_id, day, key, CASE WHEN regexp_replace(key, '^s3://open-sensor-archive/', '') SIMILAR TO '.*\.(csv|csv\.gz|parquet)'
            THEN regexp_replace(key, '^s3://open-sensor-archive/', '')
            ELSE regexp_replace(key, '^s3://open-sensor-archive/', '') || '.csv.gz' END AS object_key,
           row_number() OVER (ORDER BY day, sensor_nodes_id) AS position
    FROM export_logs WHERE exported_on IS NOT NULL AND records > 0 AND key IS NOT NULL
    AND NOT coalesce(has_error, false)
    AND (checked_on IS NULL OR checked_on < TIMESTAMPTZ '2024-04-15 00:00:00+00')
  ) WHERE position <= 10
)
SELECT c.sensor_nodes_id, c.day, c.object_key,
       CASE WHEN a.key IS NULL THEN 'missing' WHEN coalesce(list_filter(a.grants, lambda g: g.uri = 'group/AllUsers')[1].permission = 'READ', false) THEN 'ok' ELSE 'not_public' END AS status
FROM c LEFT JOIN archive_objects a ON a.key = c.object_key AND NOT starts_with(c.object_key, 's3://')
