-- uses: weekly_summary
WITH fired AS (
    SELECT user_id, 1 AS rule_no, week_start FROM weekly_summary WHERE workout_count < 3
    UNION ALL
    SELECT user_id, 2, week_start FROM weekly_summary WHERE avg_sleep_quality < 0.7
    UNION ALL
    SELECT user_id, 3, week_start FROM weekly_summary WHERE step_increment < 5000
), runs AS (
    SELECT
        *,
        week_start - 7 * row_number() OVER (PARTITION BY user_id, rule_no ORDER BY week_start)::INT
            AS run
    FROM fired
)
SELECT
    user_id,
    rule_no::BIGINT AS rule_no,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    count(*) AS week_count,
    last_week = latest AS is_current
FROM runs
JOIN (SELECT user_id, max(week_start) AS latest FROM weekly_summary GROUP BY user_id) USING (user_id)
GROUP BY user_id, rule_no, run, latest
