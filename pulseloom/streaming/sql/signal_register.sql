WITH latest AS (
    SELECT *
    FROM (
        SELECT 'exertion' AS name, user_id, event_ts AS ts, seq, perceived_exertion::DOUBLE AS value
        FROM feedback_events
        UNION ALL SELECT 'sleep', user_id, end_ts, seq, quality FROM sleep_sessions
        UNION ALL SELECT 'nutrition', user_id, log_ts, seq, nutrition_score FROM nutrition_logs
    )
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, user_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT
    user_id,
    coalesce(max(value) FILTER (name = 'exertion'), 0) AS exertion,
    max(ts) FILTER (name = 'exertion') AS exertion_ts,
    coalesce(max(value) FILTER (name = 'sleep'), 0) AS sleep_quality,
    max(ts) FILTER (name = 'sleep') AS sleep_ts,
    coalesce(max(value) FILTER (name = 'nutrition'), 0) AS nutrition_score,
    max(ts) FILTER (name = 'nutrition') AS nutrition_ts
FROM latest
GROUP BY user_id
