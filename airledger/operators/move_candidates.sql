-- The first two legacy-layout files to move.
SELECT * FROM (
  SELECT l.sensor_nodes_id, l.day, l.key,
         CAST(row_number() OVER (ORDER BY l.day, l.sensor_nodes_id) AS INTEGER) AS position
  FROM export_logs l WHERE l.sensor_nodes_id IN (SELECT sensor_nodes_id FROM sensor_nodes)
    AND l.key IS NOT NULL AND regexp_matches(l.key, '(?i)/country')
    AND l.exported_on IS NOT NULL AND l.records > 0
    AND json_extract_string(l.metadata, '$.error') IS NULL
) WHERE position <= 2
