WITH answers AS (
    SELECT request_id, response, trim(response, '`' || chr(10)) AS unfenced
    FROM api_requests
    WHERE route IN ('workout', 'nutrition') AND response IS NOT NULL
), parsed AS (
    -- json_valid lets trailing commas pass, so they are looked for outside of strings.
    SELECT request_id, response, [
        text
        FOR text IN [
            response,
            coalesce(nullif(regexp_extract(unfenced, '(?s)\{.*\}|\[.*\]'), ''), unfenced)
        ]
        IF json_valid(text)
            AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
    ][1] AS json_text
    FROM answers
)
SELECT
    request_id,
    CASE
        WHEN json_text IS NULL THEN 'failed'
        WHEN json_text = response THEN 'direct'
        ELSE 'recovered'
    END AS method,
    json_text
FROM parsed
