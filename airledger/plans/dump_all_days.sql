-- Every reading with its UTC dump day; midnight belongs to the day before.
SELECT CAST((datetime AT TIME ZONE 'UTC') - INTERVAL 1 MICROSECOND AS DATE) AS dump_day, *
FROM measurements
WHERE datetime IS NOT NULL
