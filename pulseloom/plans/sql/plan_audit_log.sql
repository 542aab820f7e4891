-- uses: extract_plan_json, validate_plans, personal_prompt_lines
WITH judged AS (
    SELECT request_id, CASE method WHEN 'failed' THEN 'parse' ELSE error END AS error
    FROM extract_plan_json LEFT JOIN validate_plans USING (request_id)
)
SELECT
    request_id, user_id, route AS plan_type, received_ts AS plan_ts, profile_line, response,
    error IS NULL AS valid, error
FROM api_requests
JOIN judged USING (request_id)
LEFT JOIN personal_prompt_lines USING (request_id, user_id, route)
