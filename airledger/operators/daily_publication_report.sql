-- Per ledger day: tracked, exported, failed, pending, records.
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), p AS (
  SELECT l.sensor_nodes_id, l.day,
         (l.queued_on IS NOT NULL AND (l.exported_on IS NULL OR l.exported_on < l.queued_on)) AS claimed,
         coalesce(l.queued_on < TIMESTAMPTZ '2024-04-16 12:00:00+00' - INTERVAL 15 MINUTE, false) AS stale
  FROM export_logs l
  JOIN sensor_nodes n ON n.sensor_nodes_id = l.sensor_nodes_id
  JOIN z ON n.timezones_id = z.gid
  WHERE (l.exported_on IS NULL OR l.modified_on > l.exported_on)
    AND timezone(z.tz, CAST(l.day + 1 AS TIMESTAMP)) <= TIMESTAMPTZ '2024-04-16 12:00:00+00'
), pending AS (
  SELECT sensor_nodes_id, day, claimed AND stale AS stale_claim,
         CAST(row_number() OVER (ORDER BY day, sensor_nodes_id) AS INTEGER) AS position
  FROM p WHERE NOT claimed OR stale
)
SELECT l.day, count(*) AS tracked, count(l.exported_on) AS exported,
       count(*) FILTER (WHERE l.has_error) AS failed, count(p.position) AS pending,
       CAST(coalesce(sum(l.records) FILTER (WHERE l.exported_on IS NOT NULL), 0) AS BIGINT) AS records
FROM export_logs l LEFT JOIN pending p ON p.sensor_nodes_id = l.sensor_nodes_id AND p.day = l.day
GROUP BY l.day
