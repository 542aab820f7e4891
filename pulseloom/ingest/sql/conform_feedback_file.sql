-- uses: csv_fields
SELECT
    'file' AS origin, line_id AS origin_id,
    f[1] AS feedback_id, f[2] AS user_id, f[3]::TIMESTAMPTZ AS event_ts,
    f[5]::BIGINT AS mood, f[6]::BIGINT AS energy,
    f[7]::BIGINT AS perceived_exertion, f[8]::BIGINT AS soreness_level,
    f[4] AS context, f[9] AS free_text
FROM csv_fields
WHERE file_name = 'feedback_events.csv' AND status = 'loaded'
UNION ALL
SELECT 'stream', *, NULL, NULL FROM feedback_events
