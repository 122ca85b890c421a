-- Fourteen-column rows of site 4242 on local day 2024-03-10 (a 23-hour day in New York).
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), dim AS (
  SELECT s.sensors_id, s.measurands_id, s.source_id AS sensor, n.sensor_nodes_id,
         n.site_name || '-' || CAST(s.sensor_systems_id AS VARCHAR) AS location,
         m.measurand, m.units, n.geom, n.ismobile, n.country, n.provider, z.tz
  FROM sensors s
  JOIN measurands m ON m.measurands_id = s.measurands_id
  JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
  JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
  JOIN z ON n.timezones_id = z.gid
  WHERE n.sensor_nodes_id = 4242
), r AS (
  SELECT d.*, x.datetime AS ts, x.value, x.lat AS mlat, x.lon AS mlon,
         timezone(d.tz, x.datetime) AS local_ts
  FROM measurements x JOIN dim d ON d.sensors_id = x.sensors_id
  WHERE x.datetime > timezone(d.tz, TIMESTAMP '2024-03-10 00:00:00')
    AND x.datetime <= timezone(d.tz, TIMESTAMP '2024-03-11 00:00:00')
), o AS (
  SELECT *, CAST(round(epoch(local_ts) - epoch(ts)) AS BIGINT) AS off FROM r
)
SELECT sensor_nodes_id AS location_id, sensors_id, measurands_id, location, country, ismobile, sensor,
       strftime(local_ts, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 3600 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST((abs(off) % 3600) // 60 AS VARCHAR), 2, '0') AS datetime,
       measurand AS parameter, units, value,
       CASE WHEN ismobile THEN mlon ELSE geom.x END AS lon,
       CASE WHEN ismobile THEN mlat ELSE geom.y END AS lat,
       provider
FROM o
