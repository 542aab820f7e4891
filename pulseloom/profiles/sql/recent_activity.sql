WITH by_activity AS (
    SELECT user_id, activity_type, count(*) AS events, sum(step_increment) AS steps
    FROM fitness_events
    WHERE user_id IS NOT NULL AND event_ts >= TIMESTAMPTZ '2026-02-21 00:00:00+00'
    GROUP BY ALL
)
SELECT
    user_id,
    trunc(coalesce(sum(steps), 0) / 7)::BIGINT AS recent_steps_avg,
    first(activity_type ORDER BY events DESC, activity_type NULLS LAST) AS favorite_activity
FROM by_activity
GROUP BY user_id
