-- Ledger counts against current readings and storage.
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), dim AS (
  SELECT s.sensors_id, n.sensor_nodes_id, z.tz
  FROM sensors s
  JOIN measurands m ON m.measurands_id = s.measurands_id
  JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
  JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
  JOIN z ON n.timezones_id = z.gid
), rd AS (
  SELECT d.sensor_nodes_id, d.tz, x.datetime, x.added_on,
         CAST(timezone(d.tz, x.datetime) AS DATE) AS cand
  FROM measurements x JOIN dim d ON d.sensors_id = x.sensors_id
), ld AS (
  SELECT sensor_nodes_id, datetime, added_on,
         CASE WHEN datetime > timezone(tz, CAST(cand AS TIMESTAMP)) THEN cand ELSE cand - 1 END AS day
  FROM rd
), k AS (
  SELECT sensor_nodes_id, day, count(*) AS n FROM ld GROUP BY 1, 2
), e AS (
  SELECT l.*, CASE WHEN regexp_replace(l.key, '^s3://open-sensor-archive/', '') SIMILAR TO '.*\.(csv|csv\.gz|parquet)'
            THEN regexp_replace(l.key, '^s3://open-sensor-archive/', '')
            ELSE regexp_replace(l.key, '^s3://open-sensor-archive/', '') || '.csv.gz' END AS object_key FROM export_logs l WHERE l.exported_on IS NOT NULL
)
SELECT e.sensor_nodes_id, e.day, e.records AS ledger_records, coalesce(k.n, 0) AS current_records,
       CASE WHEN e.key IS NULL OR e.key = 's3://None/None' THEN 'none'
            WHEN a.key IS NULL THEN 'missing' WHEN coalesce(list_filter(a.grants, lambda g: g.uri = 'group/AllUsers')[1].permission = 'READ', false) THEN 'ok' ELSE 'not_public' END AS object_status,
       (coalesce(k.n, 0) <> coalesce(e.records, 0)) OR coalesce(e.modified_on > e.exported_on, false) AS stale
FROM e
LEFT JOIN k ON k.sensor_nodes_id = e.sensor_nodes_id AND k.day = e.day
LEFT JOIN archive_objects a ON a.key = e.object_key AND NOT starts_with(e.object_key, 's3://')
