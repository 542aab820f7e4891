WITH facts AS (
    SELECT 'fitness_events' AS table_name, seq, event_id AS id, event_ts AS time,
           step_increment AS measure
    FROM fitness_events
    UNION ALL SELECT 'sleep_sessions', seq, session_id, end_ts, awakenings FROM sleep_sessions
    UNION ALL SELECT 'nutrition_logs', seq, log_id, log_ts, calories FROM nutrition_logs
    UNION ALL
    SELECT 'feedback_events', seq, feedback_id, event_ts, perceived_exertion FROM feedback_events
),
entries AS (
    SELECT *, coalesce(id, '') = '' OR seq = max(seq) OVER (PARTITION BY table_name, id) AS is_kept
    FROM (SELECT *, count(*) AS copies FROM facts GROUP BY ALL)
)
SELECT table_name, coalesce(strftime(time, '%Y-%m-%d'), 'undated') AS day_label,
       sum(copies)::BIGINT AS rows_before, sum(copies - 1)::BIGINT AS replayed,
       count(*) FILTER (NOT is_kept) AS superseded, count(*) FILTER (is_kept) AS rows_after,
       coalesce(sum(measure) FILTER (is_kept), 0)::BIGINT AS measure_total
FROM entries
GROUP BY ALL
