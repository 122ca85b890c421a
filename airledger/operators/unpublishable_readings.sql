-- Readings of unknown or unusable sensors, per sensor and reason.
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), j AS (
  SELECT s.sensors_id,
         CASE WHEN m.measurands_id IS NULL THEN 'no_measurand'
              WHEN y.sensor_systems_id IS NULL THEN 'no_system'
              WHEN n.sensor_nodes_id IS NULL THEN 'no_site'
              WHEN z.gid IS NULL THEN 'no_zone'
              WHEN z.tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_zone' END AS reason
  FROM sensors s
  LEFT JOIN measurands m ON m.measurands_id = s.measurands_id
  LEFT JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
  LEFT JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
  LEFT JOIN z ON n.timezones_id = z.gid
), r AS (
  SELECT x.sensors_id, x.added_on,
         CASE WHEN j.sensors_id IS NULL THEN 'unknown_sensor' ELSE j.reason END AS reason
  FROM measurements x LEFT JOIN j ON j.sensors_id = x.sensors_id
)
SELECT sensors_id, reason, count(*) AS readings, min(added_on) AS first_added, max(added_on) AS last_added
FROM r WHERE reason IS NOT NULL GROUP BY sensors_id, reason
