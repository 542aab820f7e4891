-- uses: timed_events
SELECT
    night.seq,
    night.user_id,
    quality,
    count(workout.seq) AS workout_count,
    coalesce(sum(seconds), 0)::BIGINT AS training_s,
    coalesce(sum(step_increment), 0)::BIGINT AS steps,
    max(workout.event_ts) AS last_workout_ts,
    (
        SELECT first(energy ORDER BY report.event_ts, report.seq)
        FROM feedback_events AS report
        WHERE report.user_id = night.user_id AND energy IS NOT NULL
            AND report.event_ts >= end_ts AND report.event_ts < end_ts + INTERVAL 24 HOURS
    ) AS next_energy
FROM sleep_sessions AS night
LEFT JOIN timed_events AS workout
    ON workout.user_id = night.user_id
    AND workout.event_ts >= start_ts - INTERVAL 24 HOURS AND workout.event_ts < start_ts
WHERE night.user_id IS NOT NULL AND end_ts > start_ts
GROUP BY night.seq, night.user_id, quality, end_ts
