-- uses: timed_events
SELECT
    report.seq,
    report.user_id,
    report.event_ts::DATE AS event_date,
    perceived_exertion,
    soreness_level,
    count(workout.seq) AS workout_count,
    coalesce(sum(seconds), 0)::BIGINT AS training_s,
    max(heart_rate_bpm) AS peak_hr
FROM feedback_events AS report
LEFT JOIN timed_events AS workout
    ON workout.user_id = report.user_id
    AND workout.event_ts::DATE = report.event_ts::DATE
    AND workout.event_ts <= report.event_ts
WHERE report.user_id IS NOT NULL AND report.event_ts IS NOT NULL
GROUP BY ALL
