-- uses: streamed_facts
-- The facts with their week, plus an empty row for every week in each user's range in each source.
WITH dated AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start
    FROM streamed_facts
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT * FROM dated
UNION ALL BY NAME
SELECT
    source,
    user_id,
    unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start
FROM dated
GROUP BY source, user_id
