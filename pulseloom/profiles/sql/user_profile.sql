-- uses: current_users
SELECT
    user_id,
    2026 - year(date_of_birth) - (strftime(date_of_birth, '%m-%d') > '02-28')::BIGINT AS age,
    coalesce(gender, 'unspecified') AS gender,
    height_cm,
    weight_kg_start AS weight_kg,
    coalesce(fitness_level, 'moderate') AS fitness_level,
    coalesce(goal, goal_type, 'maintain weight') AS goal,
    coalesce(time_available_minutes, 30) AS time_available,
    calorie_target
FROM current_users
