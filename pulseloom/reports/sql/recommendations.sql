-- uses: latest_week
WITH everyone AS (
    SELECT user_id FROM users UNION SELECT user_id FROM latest_week
), latest AS (
    SELECT *, printf('%.2f', avg_sleep_quality) AS quality
    FROM everyone LEFT JOIN latest_week USING (user_id)
    WHERE user_id <> ''
), fired AS (
    SELECT *, 1 AS rule_no, 'Only ' || workout_count || ' workouts last week. Aim for ≥ 3.' AS message
    FROM latest WHERE workout_count < 3
    UNION ALL
    SELECT *, 2, 'Sleep quality ' || quality || '. Try wind‑down routine.'
    FROM latest WHERE avg_sleep_quality < 0.7
    UNION ALL
    SELECT *, 3, 'Avg ' || trunc(step_increment / greatest(workout_count, 1))::BIGINT
        || ' steps per workout—consider extra walks.'
    FROM latest WHERE step_increment < 5000
    UNION ALL
    SELECT *, 4, 'Great job! No recommendations 🎉'
    FROM latest WHERE workout_count >= 3 AND avg_sleep_quality >= 0.7 AND step_increment >= 5000
    UNION ALL
    SELECT *, 5, 'No data available for analysis. Start tracking your activities!'
    FROM latest WHERE week_start IS NULL
)
SELECT
    user_id,
    rule_no::BIGINT AS rule_no,
    week_start,
    message,
    rule_no = 4 AS is_positive,
    bool_or(rule_no = 1 OR rule_no = 2 AND quality = '0.00') OVER (PARTITION BY user_id) AS is_warning
FROM fired
