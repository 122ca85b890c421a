-- Arrivals in (2024-04-09 12:00, 2024-04-16 12:00] make their location-days dirty.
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
  SELECT DISTINCT sensor_nodes_id, day FROM ld
  WHERE added_on > TIMESTAMPTZ '2024-04-09 12:00:00+00' AND added_on <= TIMESTAMPTZ '2024-04-16 12:00:00+00'
)
SELECT coalesce(l.sensor_nodes_id, k.sensor_nodes_id) AS sensor_nodes_id, coalesce(l.day, k.day) AS day,
       l.records, l.key,
       CASE WHEN k.day IS NULL THEN l.modified_on WHEN l.modified_on IS NULL THEN TIMESTAMPTZ '2024-04-16 12:00:00+00'
            ELSE greatest(l.modified_on, TIMESTAMPTZ '2024-04-16 12:00:00+00') END AS modified_on,
       l.queued_on, l.exported_on, l.checked_on, l.has_error, l.version, l.metadata
FROM export_logs l FULL JOIN k ON l.sensor_nodes_id = k.sensor_nodes_id AND l.day = k.day
