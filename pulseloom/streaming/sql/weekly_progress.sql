-- uses: timed_events
SELECT *, workout_count >= 3 AS workouts_met, step_increment >= 5000 AS steps_met
FROM (
    SELECT
        user_id,
        date_trunc('week', event_ts)::DATE AS week_start,
        count(event_id) AS workout_count,
        coalesce(sum(step_increment), 0)::BIGINT AS step_increment,
        avg(heart_rate_bpm) AS avg_hr
    FROM timed_events
    GROUP BY ALL
)
