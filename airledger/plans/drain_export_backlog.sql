-- All pending location-days in rounds of 500.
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
), pz AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), p AS (
  SELECT l.sensor_nodes_id, l.day,
         (l.queued_on IS NOT NULL AND (l.exported_on IS NULL OR l.exported_on < l.queued_on)) AS claimed,
         coalesce(l.queued_on < TIMESTAMPTZ '2024-04-16 12:00:00+00' - INTERVAL 15 MINUTE, false) AS stale
  FROM export_logs l
  JOIN sensor_nodes n ON n.sensor_nodes_id = l.sensor_nodes_id
  JOIN pz ON n.timezones_id = pz.gid
  WHERE (l.exported_on IS NULL OR l.modified_on > l.exported_on)
    AND timezone(pz.tz, CAST(l.day + 1 AS TIMESTAMP)) <= TIMESTAMPTZ '2024-04-16 12:00:00+00'
), pending AS (
  SELECT sensor_nodes_id, day, claimed AND stale AS stale_claim,
         CAST(row_number() OVER (ORDER BY day, sensor_nodes_id) AS INTEGER) AS position
  FROM p WHERE NOT claimed OR stale
)
SELECT w.sensor_nodes_id, w.day, CAST(ceil(w.position / 500.0) AS INTEGER) AS batch, 
       CASE WHEN coalesce(k.n, 0) > 0 THEN 's3://open-sensor-archive/records/csv.gz/locationid=' || w.sensor_nodes_id || '/year=' || strftime(w.day, '%Y')
        || '/month=' || strftime(w.day, '%m') || '/location-' || w.sensor_nodes_id || '-' || strftime(w.day, '%Y%m%d') || '.csv.gz' END AS key,
       coalesce(k.n, 0) AS records, false AS has_error
FROM pending w LEFT JOIN k ON k.sensor_nodes_id = w.sensor_nodes_id AND k.day = w.day
