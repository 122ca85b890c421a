-- Size on records least-squares line per format.
WITH p AS (
  SELECT l.records, a.size,
         CASE WHEN a.key LIKE '%.csv.gz' THEN 'csv.gz' WHEN a.key LIKE '%.csv' THEN 'csv'
              WHEN a.key LIKE '%.parquet' THEN 'parquet' END AS format
  FROM export_logs l JOIN archive_objects a
    ON a.key = regexp_replace(l.key, '^s3://open-sensor-archive/', '') AND starts_with(a.key, 'records/')
  WHERE l.records > 0
)
SELECT format, count(*) AS files, regr_slope(size, records) AS slope, regr_intercept(size, records) AS intercept
FROM p WHERE format IS NOT NULL GROUP BY format HAVING count(*) >= 2
