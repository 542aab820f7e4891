-- uses: user_profile, recent_activity, latest_feedback
WITH meals AS (
    SELECT user_id, list(seq ORDER BY log_ts, seq) AS seqs
    FROM nutrition_logs
    WHERE log_ts >= TIMESTAMPTZ '2026-02-25 00:00:00+00'
    GROUP BY user_id
)
SELECT
    user_id, age, gender, height_cm, weight_kg, fitness_level, goal, time_available,
    coalesce(recent_steps_avg, 0) AS recent_steps_avg,
    calorie_target, recent_mood, recent_exertion, recent_soreness, favorite_activity,
    coalesce(seqs, []) AS recent_meal_seqs
FROM user_profile
LEFT JOIN recent_activity USING (user_id)
LEFT JOIN latest_feedback USING (user_id)
LEFT JOIN meals USING (user_id)
