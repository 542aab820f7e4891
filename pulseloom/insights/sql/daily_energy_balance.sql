-- uses: timed_events, current_users
WITH days AS (
    SELECT
        user_id,
        coalesce(log_ts, event_ts)::DATE AS log_date,
        count(log_ts) AS meals,
        coalesce(sum(COLUMNS(['calories', 'calories_burned', 'protein_g', 'carbs_g', 'fat_g'])), 0)::BIGINT
    FROM (
        FROM timed_events
        UNION ALL BY NAME
        FROM nutrition_logs WHERE user_id IS NOT NULL AND log_ts IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    user_id,
    log_date,
    meals,
    calories AS calories_in,
    calories_burned AS calories_out,
    calories - calories_burned AS net_calories,
    CASE WHEN meals > 0 THEN calories - calorie_target END AS target_gap,
    (sum(protein_g) OVER three_days)::BIGINT AS protein_3d,
    (sum(carbs_g) OVER three_days)::BIGINT AS carbs_3d,
    (sum(fat_g) OVER three_days)::BIGINT AS fat_3d
FROM days LEFT JOIN current_users USING (user_id)
WINDOW three_days AS (PARTITION BY user_id ORDER BY log_date RANGE INTERVAL 2 DAYS PRECEDING)
