-- Readings of UTC day 2024-03-10 under the period-ending rule.
SELECT * FROM measurements
WHERE datetime > TIMESTAMPTZ '2024-03-10 00:00:00+00' AND datetime <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
