-- Files awaiting a check per day.
SELECT day, count(*) AS files FROM export_logs WHERE exported_on IS NOT NULL AND records > 0 AND key IS NOT NULL
    AND NOT coalesce(has_error, false)
    AND (checked_on IS NULL OR checked_on < TIMESTAMPTZ '2024-04-15 00:00:00+00') GROUP BY day
