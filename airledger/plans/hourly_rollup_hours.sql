-- The rollup of every hour with a reading that arrived in the given day.
WITH r AS (
  SELECT sensors_id, date_trunc('hour', datetime - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hour,
         CASE WHEN NOT isnan(value) THEN value END AS v,
         coalesce(added_on > '2024-04-14 12:00:00' AND added_on <= '2024-04-15 12:00:00', false) AS fresh
  FROM measurements
)
SELECT sensors_id, hour, count(*) FILTER (fresh) AS new_readings, count(*) AS readings, count(v) AS value_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM r WHERE hour IN (SELECT hour FROM r WHERE fresh) GROUP BY sensors_id, hour
