-- uses: csv_fields
WITH sessions AS (
    SELECT line_id, f FROM csv_fields WHERE file_name = 'sleep_sessions.csv' AND status = 'loaded'
), segments AS (
    SELECT
        line_id,
        segment ->> 'stage' AS stage,
        try_cast((segment -> 'end')::VARCHAR AS DOUBLE)
            - try_cast((segment -> 'start')::VARCHAR AS DOUBLE) AS minutes
    FROM (SELECT line_id, unnest(try_cast(f[7] AS JSON) -> '$[*]') AS segment FROM sessions)
), shares AS (
    SELECT
        line_id,
        sum(minutes) AS staged_min,
        100 * sum(CASE stage WHEN 'light' THEN minutes ELSE 0 END) / staged_min AS light,
        100 * sum(CASE stage WHEN 'deep' THEN minutes ELSE 0 END) / staged_min AS deep,
        100 * sum(CASE stage WHEN 'rem' THEN minutes ELSE 0 END) / staged_min AS rem
    FROM segments
    WHERE minutes > 0
    GROUP BY line_id
)
SELECT
    f[1] AS session_id, f[2] AS user_id, f[3] AS device_id,
    f[4]::TIMESTAMPTZ AS start_ts, f[5]::TIMESTAMPTZ AS end_ts, f[6]::DOUBLE AS quality,
    staged_min, light, deep, rem,
    f[8]::BIGINT AS avg_hr_bpm, f[9]::DOUBLE AS efficiency_pct
FROM sessions LEFT JOIN shares USING (line_id)
