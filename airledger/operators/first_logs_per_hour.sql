-- First five log objects of each hour by key.
WITH l AS (
  SELECT DISTINCT log, regexp_extract(log, '^fetches(\d{4}-\d{2}-\d{2}-\d{2})', 1) AS hour
  FROM access_log_lines
), r AS (
  SELECT hour, log, CAST(row_number() OVER (PARTITION BY hour ORDER BY log) AS INTEGER) AS position
  FROM l WHERE hour <> ''
)
SELECT * FROM r WHERE position <= 5
