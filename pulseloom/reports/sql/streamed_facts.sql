-- The four fact tables in one, each row with its source and the time that places it in a week.
SELECT 'workout' AS source, user_id, event_ts AS ts, event_id, step_increment, duration_s, heart_rate_bpm
FROM fitness_events
UNION ALL BY NAME
SELECT 'sleep' AS source, user_id, end_ts AS ts, session_id, quality FROM sleep_sessions
UNION ALL BY NAME
SELECT 'meal' AS source, user_id, log_ts AS ts, log_id, calories FROM nutrition_logs
UNION ALL BY NAME
SELECT 'feedback' AS source, user_id, event_ts AS ts, energy, perceived_exertion FROM feedback_events
