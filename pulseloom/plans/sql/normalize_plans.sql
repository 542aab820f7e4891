-- uses: workout_plan_parts, validate_plans
SELECT
    request_id,
    day_pos,
    coalesce(exercise_pos, 0) AS exercise_pos,
    user_id,
    coalesce(
        try_cast(m.day AS BIGINT),
        list_position(
            ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'],
            lower(trim(day ->> 'day'))
        ),
        try_cast(regexp_extract(day ->> 'day', '\d+') AS BIGINT),
        0
    ) AS plan_day,
    day ->> 'type' AS day_type,
    try_cast(day ->> 'total_time' AS BIGINT) AS total_time,
    exercise ->> 'name' AS exercise_name,
    try_cast(exercise ->> 'sets' AS BIGINT) AS sets,
    coalesce(try_cast(m.reps AS BIGINT), try_cast(regexp_extract(m.reps, '\d+') AS BIGINT)) AS reps,
    coalesce(
        try_cast(m.duration AS DOUBLE), try_cast(regexp_extract(m.duration, '\d+(\.\d+)?') AS DOUBLE)
    ) AS duration_min,
    coalesce(
        try_cast(exercise ->> 'rest_sec' AS BIGINT),
        try_cast(m.rest AS BIGINT),
        try_cast(regexp_extract(m.rest, '\d+') AS BIGINT)
    ) AS rest_sec
FROM workout_plan_parts JOIN validate_plans USING (request_id)
WHERE valid AND day_pos IS NOT NULL
