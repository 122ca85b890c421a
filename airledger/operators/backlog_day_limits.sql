-- Ten busiest check-backlog days, running totals and per-run limits.
WITH c AS (
  SELECT day, count(*) AS files FROM export_logs WHERE exported_on IS NOT NULL AND records > 0 AND key IS NOT NULL
    AND NOT coalesce(has_error, false)
    AND (checked_on IS NULL OR checked_on < TIMESTAMPTZ '2024-04-15 00:00:00+00') GROUP BY day
), r AS (
  SELECT day, files, CAST(row_number() OVER (ORDER BY files DESC, day) AS INTEGER) AS position FROM c
)
SELECT day, files, position,
       CAST(sum(files) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       CAST(sum(files) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1000 AS BIGINT) AS day_limit
FROM r WHERE position <= 10
