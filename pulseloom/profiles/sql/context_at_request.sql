WITH requests AS (
    SELECT request_id, user_id, received_ts
    FROM api_requests
    WHERE route IN ('workout', 'nutrition')
), by_activity AS (
    SELECT request_id, activity_type, count(*) AS events, sum(step_increment) AS steps
    FROM requests JOIN fitness_events USING (user_id)
    WHERE event_ts BETWEEN received_ts - INTERVAL 168 HOURS AND received_ts
    GROUP BY ALL
), activity AS (
    SELECT
        request_id,
        sum(steps) AS steps,
        first(activity_type ORDER BY events DESC, activity_type NULLS LAST) AS favorite_activity
    FROM by_activity
    GROUP BY request_id
), ratings AS (
    SELECT request_id, mood, perceived_exertion, soreness_level
    FROM requests JOIN feedback_events USING (user_id)
    WHERE event_ts <= received_ts
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_ts DESC, seq DESC) = 1
), meals AS (
    SELECT request_id, count(*) AS meal_count, sum(calories) AS calories
    FROM requests JOIN nutrition_logs USING (user_id)
    WHERE log_ts BETWEEN received_ts - INTERVAL 72 HOURS AND received_ts
    GROUP BY request_id
)
SELECT
    requests.*,
    trunc(coalesce(steps, 0) / 7)::BIGINT AS recent_steps_avg,
    favorite_activity,
    mood AS recent_mood,
    perceived_exertion AS recent_exertion,
    soreness_level AS recent_soreness,
    coalesce(meal_count, 0) AS recent_meals,
    coalesce(calories, 0)::BIGINT AS recent_calories
FROM requests
LEFT JOIN activity USING (request_id)
LEFT JOIN ratings USING (request_id)
LEFT JOIN meals USING (request_id)
