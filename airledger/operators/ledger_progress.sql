-- Ledger health figure.
SELECT count(*) AS total, count(exported_on) AS exported,
       count(*) FILTER (WHERE has_error) AS errors,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) - count(exported_on)) / count(*) END AS pending_share
FROM export_logs
