-- Daily dump files with day, upload time, path and KB.
WITH d AS (
  SELECT key, last_modified, size,
         CASE WHEN regexp_matches(key, '/measurements_v1_\d{8}00_\d{8}00\.csv')
                THEN regexp_extract(key, '/measurements_v1_(\d{8})00_', 1)
              WHEN regexp_matches(key, '^testing/measurements_v0_\d{14}_\d{14}\.csv')
                THEN regexp_extract(key, '^testing/measurements_v0_(\d{8})', 1) END AS digits
  FROM archive_objects
)
SELECT CAST(try_strptime(digits, '%Y%m%d') AS DATE) AS day, last_modified AS added,
       's3://open-sensor-archive/' || key AS path, size / 1024.0 AS size_kb
FROM d WHERE try_strptime(digits, '%Y%m%d') IS NOT NULL
