SELECT
    user_id,
    type_filter,
    row_number() OVER (PARTITION BY user_id, type_filter ORDER BY received_ts DESC, request_id DESC)
        AS recency,
    request_id,
    route AS plan_type,
    received_ts AS plan_ts,
    response
FROM (SELECT *, unnest(['all', route]) AS type_filter FROM api_requests)
WHERE route IN ('workout', 'nutrition') AND response IS NOT NULL
QUALIFY recency <= 10
