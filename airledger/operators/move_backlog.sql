-- Legacy-layout files per day; the key falls back to metadata Key.
SELECT day, count(*) AS files FROM export_logs
WHERE regexp_matches(coalesce(key, json_extract_string(metadata, '$.Key')), '(?i)/country')
GROUP BY day
