-- uses: workout_plan_parts
WITH checks AS (
    SELECT
        request_id,
        day_pos,
        '-?\d+(\.0+)?|"\d+"' AS whole,
        whole || '|".*"' AS whole_or_text,
        plan IS NOT NULL AS parses,
        json_type(plan) = 'ARRAY'
            AND (day_pos IS NULL OR json_type(day) = 'OBJECT')
            AND coalesce(json_type(day, '$.exercises'), 'ARRAY') = 'ARRAY'
            AND (exercise_pos IS NULL OR json_type(exercise) = 'OBJECT') AS has_shape,
        day_pos IS NULL OR (
            regexp_full_match(m.day, whole_or_text)
            AND m.type LIKE '"%'
            AND regexp_full_match(m.total_time, whole)
        ) AS day_is_valid,
        exercise_pos IS NULL OR (
            m.name LIKE '"%'
            AND regexp_full_match(m.sets, whole)
            AND coalesce(regexp_full_match(m.reps, whole_or_text), true)
            AND coalesce(regexp_matches(m.duration, '^["\d-]'), true)
            AND coalesce(
                regexp_full_match(m.rest_sec, whole), regexp_full_match(m.rest, whole_or_text), true
            )
        ) AS exercise_is_valid
    FROM workout_plan_parts
), verdicts AS (
    SELECT
        request_id,
        CASE
            WHEN NOT bool_and(parses) THEN 'parse'
            WHEN NOT bool_and(has_shape IS TRUE) THEN 'shape'
            WHEN NOT bool_and((day_is_valid AND exercise_is_valid) IS TRUE) THEN 'validation'
        END AS error,
        count(DISTINCT day_pos) AS days
    FROM checks
    GROUP BY request_id
)
SELECT request_id, error IS NULL AS valid, error, CASE WHEN error IS NULL THEN days END AS day_count
FROM verdicts
