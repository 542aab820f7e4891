-- uses: weekly_summary, streamed_facts, new_fitness_events, new_sleep_sessions, new_nutrition_logs, new_feedback_events
WITH entries AS (
    SELECT 'workout' AS source, event_ts AS ts, * FROM new_fitness_events
    UNION ALL BY NAME
    SELECT 'sleep' AS source, end_ts AS ts, * FROM new_sleep_sessions
    UNION ALL BY NAME
    SELECT 'meal' AS source, log_ts AS ts, * FROM new_nutrition_logs
    UNION ALL BY NAME
    SELECT 'feedback' AS source, event_ts AS ts, * FROM new_feedback_events
), dated AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start
    FROM (SELECT * FROM streamed_facts UNION ALL BY NAME SELECT * FROM entries)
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
    coalesce(avg(perceived_exertion), 0) AS avg_exertion,
    (user_id, week_start) NOT IN (SELECT (user_id, week_start) FROM weekly_summary) AS is_new,
    count(seq) AS new_rows
FROM covered LEFT JOIN dated USING (user_id, week_start)
GROUP BY user_id, week_start
