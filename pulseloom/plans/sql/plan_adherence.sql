-- uses: normalize_plans
WITH planned AS (
    SELECT request_id, plan_day, user_id, sum(total_time)::BIGINT AS planned_min
    FROM normalize_plans
    WHERE exercise_pos <= 1
    GROUP BY ALL
), next_week AS (
    SELECT request_id, received_ts::DATE + unnest(generate_series(1, 7))::INT AS plan_date
    FROM api_requests
), workouts AS (
    SELECT DISTINCT seq, user_id, event_ts::DATE AS plan_date, duration_s FROM fitness_events
)
SELECT
    request_id,
    plan_day,
    user_id,
    plan_date,
    planned_min,
    count(seq) AS workout_count,
    coalesce(sum(duration_s) FILTER (duration_s > 0), 0)::BIGINT AS actual_s,
    actual_s >= 60 * planned_min AS is_met
FROM planned
JOIN next_week USING (request_id)
LEFT JOIN workouts USING (user_id, plan_date)
WHERE isodow(plan_date) = plan_day
GROUP BY request_id, plan_day, user_id, plan_date, planned_min
