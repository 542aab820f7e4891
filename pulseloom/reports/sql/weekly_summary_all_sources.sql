-- uses: streamed_facts, conform_minute_events, conform_sleep_file, conform_feedback_file, csv_fields
WITH facts AS (
    SELECT * FROM streamed_facts
    UNION ALL BY NAME
    SELECT 'workout' AS source, event_ts AS ts, * FROM conform_minute_events
    UNION ALL BY NAME
    SELECT 'sleep' AS source, user_id, end_ts AS ts, session_id, quality FROM conform_sleep_file
    UNION ALL BY NAME
    SELECT 'meal' AS source, user_id, f[4]::TIMESTAMPTZ AS ts, f[2] AS log_id, f[7]::BIGINT AS calories
    FROM csv_fields
    WHERE file_name = 'nutrition_logs.csv' AND status = 'loaded'
    UNION ALL BY NAME
    SELECT 'feedback' AS source, user_id, event_ts AS ts, energy, perceived_exertion
    FROM conform_feedback_file
    WHERE origin = 'file'
), dated AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start
    FROM facts
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), covered AS (
    SELECT DISTINCT
        user_id,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start
    FROM dated
    GROUP BY source, user_id
)
SELECT
    user_id,
    week_start,
    coalesce(sum(step_increment), 0)::BIGINT AS step_increment,
    coalesce(avg(duration_s), 0) AS avg_duration_s,
    coalesce(avg(heart_rate_bpm), 0) AS avg_hr,
    count(event_id) AS workout_count,
    coalesce(avg(quality), 0) AS avg_sleep_quality,
    count(session_id) AS sleep_sessions,
    coalesce(sum(calories), 0)::BIGINT AS calories,
    count(log_id) AS meals_logged,
    coalesce(avg(energy), 0) AS avg_energy,
    coalesce(avg(perceived_exertion), 0) AS avg_exertion
FROM covered LEFT JOIN dated USING (user_id, week_start)
GROUP BY user_id, week_start
