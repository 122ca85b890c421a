-- Hours with readings per site and local day, of the hours the day has (elapsed-hour index).
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), dim AS (
  SELECT s.sensors_id, n.sensor_nodes_id, z.tz
  FROM sensors s
  JOIN measurands m ON m.measurands_id = s.measurands_id
  JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
  JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
  JOIN z ON n.timezones_id = z.gid
), r AS (
  SELECT d.sensor_nodes_id, d.tz, x.sensors_id, x.datetime,
         CAST(timezone(d.tz, x.datetime) AS DATE) AS cand
  FROM measurements x JOIN dim d ON d.sensors_id = x.sensors_id
), k AS (
  SELECT *, CASE WHEN datetime > timezone(tz, CAST(cand AS TIMESTAMP)) THEN cand ELSE cand - 1 END AS day
  FROM r
), b AS (
  SELECT *, timezone(tz, CAST(day AS TIMESTAMP)) AS day_start,
         timezone(tz, CAST(day + 1 AS TIMESTAMP)) AS day_end
  FROM k
), h AS (
  SELECT *, (epoch_us(datetime) - epoch_us(day_start) + 3599999999) // 3600000000 AS hour,
         CAST((epoch_us(day_end) - epoch_us(day_start) + 3599999999) // 3600000000 AS INTEGER) AS hours_in_day
  FROM b
)
SELECT sensor_nodes_id, day, count(*) AS records, count(DISTINCT sensors_id) AS sensors,
       count(DISTINCT hour) AS hours_covered, hours_in_day,
       count(DISTINCT hour) / hours_in_day AS coverage
FROM h GROUP BY sensor_nodes_id, day, tz, hours_in_day
