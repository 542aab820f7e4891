-- uses: timed_events
WITH days AS (
    SELECT
        user_id,
        coalesce(event_ts, end_ts, log_ts)::DATE AS day,
        [sum(duration_s), avg(quality), sum(step_increment)]::DOUBLE[] AS xs,
        [avg(perceived_exertion), avg(energy), sum(calories)]::DOUBLE[] AS ys
    FROM (
        FROM timed_events
        UNION ALL BY NAME FROM sleep_sessions
        UNION ALL BY NAME FROM nutrition_logs
        UNION ALL BY NAME FROM feedback_events
    )
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT
        user_id,
        unnest(['duration_exertion', 'sleep_energy', 'steps_calories']) AS pair_name,
        unnest(xs) AS x,
        unnest(ys) AS y
    FROM days
)
SELECT
    user_id,
    pair_name,
    count(*) AS day_count,
    CASE WHEN day_count >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END
        AS correlation
FROM pairs
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY user_id, pair_name
