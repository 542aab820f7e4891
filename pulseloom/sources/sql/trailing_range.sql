SELECT *
FROM nutrition_logs
WHERE log_ts >= TIMESTAMPTZ '2026-02-25 00:00:00+00'
