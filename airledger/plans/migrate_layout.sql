-- The first two legacy files, their new csv.gz keys and the outcome judged from the listing.
WITH c AS (
  SELECT * FROM (
    SELECT l.sensor_nodes_id, l.day, l.key,
           row_number() OVER (ORDER BY l.day, l.sensor_nodes_id) AS position
    FROM export_logs l WHERE l.sensor_nodes_id IN (SELECT sensor_nodes_id FROM sensor_nodes)
    AND l.key IS NOT NULL AND regexp_matches(l.key, '(?i)/country')
    AND l.exported_on IS NOT NULL AND l.records > 0
    AND json_extract_string(l.metadata, '$.error') IS NULL
  ) WHERE position <= 2
), p AS (
  SELECT sensor_nodes_id, day, key AS old_key,
         's3://' || CASE WHEN starts_with(key, 's3://') THEN regexp_extract(key, '^s3://([^/]*)', 1) ELSE 'open-sensor-archive' END
           || '/records/csv.gz/locationid=' || sensor_nodes_id || '/year=' || strftime(day, '%Y')
           || '/month=' || strftime(day, '%m') || '/location-' || sensor_nodes_id || '-' || strftime(day, '%Y%m%d') || '.csv.gz' AS new_key
  FROM c
), q AS (
  SELECT *,
    CASE WHEN NOT starts_with(old_key, 's3://') OR starts_with(old_key, 's3://open-sensor-archive/') THEN
      CASE WHEN regexp_replace(old_key, '^s3://[^/]*/?', '') LIKE '%.csv.gz' THEN regexp_replace(old_key, '^s3://[^/]*/?', '')
           ELSE regexp_replace(old_key, '^s3://[^/]*/?', '') || '.csv.gz' END END AS src,
    CASE WHEN starts_with(new_key, 's3://open-sensor-archive/') THEN regexp_replace(new_key, '^s3://[^/]*/?', '') END AS dst
  FROM p
)
SELECT sensor_nodes_id, day, old_key, new_key,
       CASE WHEN src IN (SELECT key FROM archive_objects) OR dst IN (SELECT key FROM archive_objects)
            THEN 'moved' ELSE 'NoSuchKey' END AS outcome
FROM q
