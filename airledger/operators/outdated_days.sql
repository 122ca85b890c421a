-- Exported rows written in a format version below 1.
SELECT sensor_nodes_id, day, version,
       CAST(row_number() OVER (ORDER BY day, sensor_nodes_id) AS INTEGER) AS position
FROM export_logs WHERE exported_on IS NOT NULL AND coalesce(version, 0) < 1
