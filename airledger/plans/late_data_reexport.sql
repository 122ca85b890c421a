-- Exported location-days that received readings after their export.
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
)
SELECT l.sensor_nodes_id, l.day, count(*) FILTER (WHERE ld.added_on > l.exported_on) AS late_rows, count(*) AS records
FROM export_logs l JOIN ld ON ld.sensor_nodes_id = l.sensor_nodes_id AND ld.day = l.day
WHERE l.exported_on IS NOT NULL
GROUP BY l.sensor_nodes_id, l.day
HAVING count(*) FILTER (WHERE ld.added_on > l.exported_on) > 0
