-- The inventory query: versions repeat readings, stale sensors leave with NOT IN semantics.
SELECT n.sensor_nodes_id, CAST((x.datetime AT TIME ZONE 'UTC') - INTERVAL 1 SECOND AS DATE) AS day,
       count(x.value) AS n
FROM measurements x
JOIN sensors s ON s.sensors_id = x.sensors_id
JOIN measurands m ON m.measurands_id = s.measurands_id
JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
LEFT JOIN versions v ON v.sensors_id = x.sensors_id
WHERE x.sensors_id NOT IN (SELECT sensors_id FROM stale_versions)
GROUP BY 1, 2
