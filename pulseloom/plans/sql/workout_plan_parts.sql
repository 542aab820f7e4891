-- uses: extract_plan_json
-- Every workout answer taken apart into days and exercises. The struct m has each member's JSON
-- text, which is null if the member is absent or null.
WITH plans AS (
    SELECT request_id, user_id, json_text::JSON AS plan
    FROM api_requests JOIN extract_plan_json USING (request_id)
    WHERE route = 'workout'
), days AS (
    SELECT request_id, unnest(list) AS day, generate_subscripts(list, 1) AS day_pos
    FROM (SELECT request_id, plan -> '$[*]' AS list FROM plans)
), exercises AS (
    SELECT request_id, day_pos, unnest(list) AS exercise, generate_subscripts(list, 1) AS exercise_pos
    FROM (SELECT request_id, day_pos, day -> '$.exercises[*]' AS list FROM days)
)
SELECT *, {
    'day': nullif((day -> 'day')::VARCHAR, 'null'),
    'type': nullif((day -> 'type')::VARCHAR, 'null'),
    'total_time': nullif((day -> 'total_time')::VARCHAR, 'null'),
    'name': nullif((exercise -> 'name')::VARCHAR, 'null'),
    'sets': nullif((exercise -> 'sets')::VARCHAR, 'null'),
    'reps': nullif((exercise -> 'reps')::VARCHAR, 'null'),
    'duration': coalesce(
        nullif((exercise -> 'duration_min')::VARCHAR, 'null'),
        nullif((exercise -> 'duration')::VARCHAR, 'null')
    ),
    'rest_sec': nullif((exercise -> 'rest_sec')::VARCHAR, 'null'),
    'rest': nullif((exercise -> 'rest')::VARCHAR, 'null')
} AS m
FROM plans
LEFT JOIN days USING (request_id)
LEFT JOIN exercises USING (request_id, day_pos)
