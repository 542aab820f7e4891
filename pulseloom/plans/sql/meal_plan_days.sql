-- uses: extract_plan_json, current_users
WITH days AS (
    SELECT request_id, user_id, json_text::JSON AS plan, unnest([1, 2, 3])::BIGINT AS plan_day
    FROM api_requests JOIN extract_plan_json USING (request_id)
    WHERE route = 'nutrition' AND json_text IS NOT NULL
), meals AS (
    SELECT *, [
        [item FOR item IN list_append(meal -> '$[*]', meal) IF json_type(item) = 'OBJECT']
        FOR meal IN json_extract(
            plan -> ('day' || plan_day), ['breakfast', 'lunch', 'dinner', 'snacks']
        )
    ] AS by_meal
    FROM days
), totals AS (
    SELECT *, coalesce(len(flatten(by_meal)), 0) AS item_count, [
        coalesce(list_sum([
            try_cast(json_extract(item, name)::VARCHAR AS DOUBLE) FOR item IN flatten(by_meal)
        ]), 0)
        FOR name IN ['calories', 'protein', 'carbs', 'fat']
    ] AS sums
    FROM meals
)
SELECT
    request_id,
    plan_day,
    user_id,
    item_count,
    3 - coalesce(len([items FOR items IN by_meal[1:3] IF len(items) > 0]), 0) AS empty_meals,
    sums[1] AS calories,
    sums[2] AS protein,
    sums[3] AS carbs,
    sums[4] AS fat,
    CASE WHEN item_count > 0 THEN sums[1] - calorie_target END AS target_gap
FROM totals LEFT JOIN current_users USING (user_id)
