-- Run summary over the exported ledger rows.
WITH m AS (
  SELECT NOT coalesce(has_error, false) AS success,
         CAST(json_extract_string(metadata, '$.msec') AS DOUBLE) AS msec
  FROM export_logs WHERE exported_on IS NOT NULL
)
SELECT count(*) AS attempted, count(*) FILTER (WHERE success) AS succeeded,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round_even(100.0 * count(*) FILTER (WHERE success) / count(*), 2) END AS success_pct,
       CASE WHEN count(*) FILTER (WHERE success) = 0 THEN NULL
            ELSE sum(msec) FILTER (WHERE success) / count(*) FILTER (WHERE success) END AS ms_per_file
FROM m
