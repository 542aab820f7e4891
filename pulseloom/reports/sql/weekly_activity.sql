-- uses: facts_by_week
SELECT
    user_id,
    week_start,
    coalesce(sum(step_increment), 0)::BIGINT AS step_increment,
    avg(duration_s) AS avg_duration_s,
    avg(heart_rate_bpm) AS avg_hr,
    count(event_id) AS workout_count
FROM facts_by_week
WHERE source = 'workout'
GROUP BY ALL
