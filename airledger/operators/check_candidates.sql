-- The first ten files due for a check.
SELECT * FROM (
  SELECT sensor_nodes_id, day, key,
         CAST(row_number() OVER (ORDER BY day, sensor_nodes_id) AS INTEGER) AS position
  FROM export_logs WHERE exported_on IS NOT NULL AND records > 0 AND key IS NOT NULL
    AND NOT coalesce(has_error, false)
    AND (checked_on IS NULL OR checked_on < TIMESTAMPTZ '2024-04-15 00:00:00+00')
) WHERE position <= 10
