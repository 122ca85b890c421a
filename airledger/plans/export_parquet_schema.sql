-- The fixed columns of every site-day's Parquet file, and its number of rows.
WITH readings AS (
  SELECT n.sensor_nodes_id, m.datetime, regexp_replace(z.tzid, '^posix/', '') AS tz
  FROM measurements m JOIN sensors s USING (sensors_id) JOIN measurands USING (measurands_id)
  JOIN sensor_systems USING (sensor_systems_id) JOIN sensor_nodes n USING (sensor_nodes_id)
  JOIN timezones z ON z.gid = n.timezones_id
), dated AS (
  SELECT *, CAST(timezone(tz, datetime) AS DATE) AS cand FROM readings
), days AS (
  SELECT sensor_nodes_id, CASE WHEN datetime > timezone(tz, CAST(cand AS TIMESTAMP)) THEN cand ELSE cand - 1 END AS day, count(*) AS records
  FROM dated GROUP BY ALL
), columns(position, column_name, column_type) AS (
  VALUES (1, 'location_id', 'bigint'), (2, 'sensors_id', 'bigint'), (3, 'location', 'string'), (4, 'datetime', 'string'),
         (5, 'lat', 'double'), (6, 'lon', 'double'), (7, 'parameter', 'string'), (8, 'units', 'string'), (9, 'value', 'double')
)
SELECT sensor_nodes_id, day, position, column_name, column_type, records FROM days, columns
