-- uses: extract_plan_json, validate_plans
SELECT
    coalesce(week, 'all') AS week_label,
    coalesce(route, 'all') AS plan_type,
    count(*) AS requests,
    count(*) FILTER (response IS NULL) AS unanswered,
    count(*) FILTER (method = 'recovered') AS recovered,
    count(*) FILTER (method = 'failed') AS parse_errors,
    count(*) FILTER (error = 'shape') AS shape_errors,
    count(*) FILTER (error = 'validation') AS validation_errors,
    count(*) FILTER (json_text IS NOT NULL AND error IS NULL) AS valid_plans,
    valid_plans / nullif(count(response), 0) AS valid_rate
FROM (SELECT *, strftime(date_trunc('week', received_ts), '%Y-%m-%d') AS week FROM api_requests)
LEFT JOIN extract_plan_json USING (request_id)
LEFT JOIN validate_plans USING (request_id)
WHERE route IN ('workout', 'nutrition')
GROUP BY CUBE (week, route)
