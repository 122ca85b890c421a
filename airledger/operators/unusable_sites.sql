-- Sensors that cannot be published, with the first failing reason.
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), j AS (
  SELECT s.sensors_id, m.measurands_id AS m_id, y.sensor_systems_id AS y_id,
         n.sensor_nodes_id AS n_id, z.gid, z.tz
  FROM sensors s
  LEFT JOIN measurands m ON m.measurands_id = s.measurands_id
  LEFT JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
  LEFT JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
  LEFT JOIN z ON n.timezones_id = z.gid
), r AS (
  SELECT sensors_id, n_id,
         CASE WHEN m_id IS NULL THEN 'no_measurand'
              WHEN y_id IS NULL THEN 'no_system'
              WHEN n_id IS NULL THEN 'no_site'
              WHEN gid IS NULL THEN 'no_zone'
              WHEN tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_zone' END AS reason
  FROM j
)
SELECT sensors_id,
       CASE WHEN reason IN ('no_measurand', 'no_system', 'no_site') THEN NULL ELSE n_id END AS sensor_nodes_id,
       reason
FROM r WHERE reason IS NOT NULL
