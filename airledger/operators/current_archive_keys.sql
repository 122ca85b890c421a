-- Current csv.gz key of every ledger row.
SELECT l.sensor_nodes_id, l.day, 's3://open-sensor-archive/records/csv.gz/locationid=' || l.sensor_nodes_id || '/year=' || strftime(l.day, '%Y')
        || '/month=' || strftime(l.day, '%m') || '/location-' || l.sensor_nodes_id || '-' || strftime(l.day, '%Y%m%d') || '.csv.gz' AS key, coalesce(l.key = 's3://open-sensor-archive/records/csv.gz/locationid=' || l.sensor_nodes_id || '/year=' || strftime(l.day, '%Y')
        || '/month=' || strftime(l.day, '%m') || '/location-' || l.sensor_nodes_id || '-' || strftime(l.day, '%Y%m%d') || '.csv.gz', false) AS moved
FROM export_logs l
