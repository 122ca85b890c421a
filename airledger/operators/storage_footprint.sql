-- Objects and sizes per top-level prefix and overall.
WITH p AS (SELECT regexp_extract(key, '^([^/]*/)', 1) AS prefix, size FROM archive_objects)
SELECT prefix, count(*) AS objects, sum(size) / 1024.0 AS total_kb, sum(size) / 1024.0 / count(*) AS mean_kb
FROM p GROUP BY prefix
UNION ALL
SELECT '*', count(*), sum(size) / 1024.0, sum(size) / 1024.0 / count(*) FROM archive_objects
