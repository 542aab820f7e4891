-- uses: facts_by_week
SELECT
    user_id,
    week_start,
    coalesce(sum(calories), 0)::BIGINT AS calories,
    count(log_id) AS meals_logged
FROM facts_by_week
WHERE source = 'meal'
GROUP BY ALL
