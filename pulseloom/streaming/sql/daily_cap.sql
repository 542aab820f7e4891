SELECT
    kind,
    seq,
    user_id,
    ts::DATE AS event_date,
    row_number() OVER (PARTITION BY kind, user_id, event_date ORDER BY seq) AS slot
FROM (
    SELECT 'sleep' AS kind, 1 AS cap, seq, user_id, end_ts AS ts FROM sleep_sessions
    UNION ALL SELECT 'nutrition', 3, seq, user_id, log_ts FROM nutrition_logs
    UNION ALL SELECT 'feedback', 1, seq, user_id, event_ts FROM feedback_events
)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY slot <= cap
