-- One row per sensor that joins its measurand, system, site and zone (all inner).
SELECT s.sensors_id, s.source_id AS sensor,
       n.site_name || '-' || CAST(s.sensor_systems_id AS VARCHAR) AS location,
       s.measurands_id, m.measurand, m.units, n.sensor_nodes_id,
       n.geom.x AS lon, n.geom.y AS lat, n.ismobile, z.tzid AS tz
FROM sensors s
JOIN measurands m ON m.measurands_id = s.measurands_id
JOIN sensor_systems y ON y.sensor_systems_id = s.sensor_systems_id
JOIN sensor_nodes n ON n.sensor_nodes_id = y.sensor_nodes_id
JOIN timezones z ON n.timezones_id = z.gid
