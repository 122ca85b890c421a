-- Zones used by sites, grouped by UTC offset (minutes) at 2024-04-16 12:00 UTC.
WITH z AS (
  SELECT gid, tzid, regexp_replace(tzid, '^posix/', '') AS tz FROM timezones
  WHERE tzid NOT LIKE '%posix%'
), s AS (
  SELECT z.tzid,
         CAST(round((epoch(timezone(z.tz, TIMESTAMPTZ '2024-04-16 12:00:00+00'))
                     - epoch(TIMESTAMP '2024-04-16 12:00:00')) / 60) AS INTEGER) AS offset_minutes
  FROM sensor_nodes n JOIN z ON n.timezones_id = z.gid
)
SELECT offset_minutes, list_sort(list_distinct(list(tzid))) AS zones, count(*) AS sites
FROM s GROUP BY offset_minutes
