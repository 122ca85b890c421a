-- Ledger rows whose next local midnight is at or before 2024-04-16 12:00 UTC.
WITH z AS (
  SELECT gid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
), e AS (
  SELECT l.sensor_nodes_id, l.day, timezone(z.tz, CAST(l.day + 1 AS TIMESTAMP)) AS day_end
  FROM export_logs l
  JOIN sensor_nodes n ON n.sensor_nodes_id = l.sensor_nodes_id
  JOIN z ON n.timezones_id = z.gid
)
SELECT * FROM e WHERE day_end <= TIMESTAMPTZ '2024-04-16 12:00:00+00'
