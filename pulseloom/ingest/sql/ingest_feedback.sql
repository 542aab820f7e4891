WITH posts AS (
    SELECT *, CASE
        WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
        THEN try_cast(payload AS JSON)
    END AS post
    FROM api_requests
    WHERE route = 'feedback'
), rated AS (
    SELECT *, [
        CASE WHEN regexp_full_match((post -> name)::VARCHAR, '-?\d+|"\d+"')
            THEN try_cast(post ->> name AS BIGINT) END
        FOR name IN ['mood', 'energy', 'perceived_exertion', 'soreness_level']
    ] AS ratings
    FROM posts
)
SELECT
    request_id,
    user_id,
    post IS NOT NULL AS accepted,
    CASE WHEN accepted THEN coalesce(try_cast(post ->> 'event_ts' AS TIMESTAMPTZ), received_ts) END
        AS event_ts,
    ratings[1] AS mood,
    ratings[2] AS energy,
    ratings[3] AS perceived_exertion,
    ratings[4] AS soreness_level,
    list_sort([
        name FOR name IN json_keys(post)
        IF name NOT IN ('user_id', 'event_ts', 'mood', 'energy', 'perceived_exertion', 'soreness_level')
    ]) AS extra_keys
FROM rated
