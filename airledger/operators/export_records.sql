-- Published record rows with their local day, written with the range test
-- (local midnight starting D, local midnight starting D+1] rather than a bucket expression.
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), dim AS (
  SELECT s.sensors_id, n.sensor_nodes_id,
         n.site_name || '-' || CAST(s.sensor_systems_id AS VARCHAR) AS location,
         m.measurand, m.units, n.geom, n.ismobile, z.tz
  FROM sensors s
  JOIN measurands m ON m.measurands_id = s.measurands_id
  JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
  JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
  JOIN z ON n.timezones_id = z.gid
), r AS (
  SELECT d.*, x.datetime AS ts, x.value, x.lat AS mlat, x.lon AS mlon,
         CAST(timezone(d.tz, x.datetime) AS DATE) AS cand,
         timezone(d.tz, x.datetime) AS local_ts
  FROM measurements x JOIN dim d ON d.sensors_id = x.sensors_id
), o AS (
  SELECT *, CAST(round(epoch(local_ts) - epoch(ts)) AS BIGINT) AS off
  FROM r
)
SELECT sensor_nodes_id AS location_id,
       sensors_id,
       location,
       strftime(local_ts, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 3600 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST((abs(off) % 3600) // 60 AS VARCHAR), 2, '0') AS datetime,
       CASE WHEN ismobile THEN mlat ELSE geom.y END AS lat,
       CASE WHEN ismobile THEN mlon ELSE geom.x END AS lon,
       measurand AS parameter,
       units,
       value,
       CASE WHEN ts > timezone(tz, CAST(cand AS TIMESTAMP)) THEN cand ELSE cand - 1 END AS day
FROM o
