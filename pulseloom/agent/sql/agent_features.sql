WITH steps AS (
    SELECT
        user_id,
        row_number() OVER arrival AS step,
        seq,
        event_ts,
        avg(coalesce(heart_rate_bpm, 0)) OVER (arrival ROWS 29 PRECEDING) AS avg_hr,
        avg(coalesce(step_increment, 0)) OVER (arrival ROWS 29 PRECEDING) AS avg_step
    FROM (SELECT DISTINCT * FROM fitness_events WHERE user_id IS NOT NULL)
    WINDOW arrival AS (PARTITION BY user_id ORDER BY seq)
), signals AS (
    SELECT name, user_id, event_ts, arg_max(value, seq) AS value
    FROM (
        SELECT 'exertion' AS name, user_id, event_ts, seq, perceived_exertion::DOUBLE AS value
        FROM feedback_events
        UNION ALL SELECT 'sleep', user_id, end_ts, seq, quality FROM sleep_sessions
        UNION ALL SELECT 'nutrition', user_id, log_ts, seq, nutrition_score FROM nutrition_logs
    )
    WHERE event_ts IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id,
    step,
    seq,
    event_ts,
    (step - 1) // 100 AS episode,
    (step - 1) % 100 + 1 AS episode_step,
    avg_hr,
    avg_step,
    coalesce(e.value, 0) AS exertion,
    coalesce(s.value, 0) AS sleep_quality,
    coalesce(n.value, 0) AS nutrition_score
FROM steps
ASOF LEFT JOIN (FROM signals WHERE name = 'exertion') AS e USING (user_id, event_ts)
ASOF LEFT JOIN (FROM signals WHERE name = 'sleep') AS s USING (user_id, event_ts)
ASOF LEFT JOIN (FROM signals WHERE name = 'nutrition') AS n USING (user_id, event_ts)
