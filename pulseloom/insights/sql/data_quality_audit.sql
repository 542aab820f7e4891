WITH entries AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT 'fitness_events' AS table_name, seq, user_id, event_id AS id, event_ts AS ts
        FROM fitness_events
        UNION ALL SELECT 'sleep_sessions', seq, user_id, session_id, end_ts FROM sleep_sessions
        UNION ALL SELECT 'nutrition_logs', seq, user_id, log_id, log_ts FROM nutrition_logs
        UNION ALL SELECT 'feedback_events', seq, user_id, feedback_id, event_ts FROM feedback_events
    )
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        min(seq) OVER (PARTITION BY table_name, id) AS first_seq,
        max(ts) OVER (
            PARTITION BY table_name, user_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS furthest
    FROM entries
)
SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    sum(copies - 1)::BIGINT AS replayed,
    count(id) FILTER (seq > first_seq) AS resent,
    count(*) FILTER (user_id IS NULL) AS no_user,
    count(*) FILTER (ts IS NULL) AS no_time,
    count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
        AS unknown_user,
    count(*) FILTER (ts > TIMESTAMPTZ '2026-02-28 00:00:00+00') AS in_future,
    count(user_id) FILTER (ts < furthest - INTERVAL 48 HOURS) AS late
FROM compared
GROUP BY table_name
