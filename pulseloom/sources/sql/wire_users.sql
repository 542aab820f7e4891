-- uses: wire_values
SELECT
    seq,
    f['user_id'].text AS user_id,
    f['user_name'].text AS user_name,
    f['email'].text AS email,
    f['date_of_birth'].date AS date_of_birth,
    f['height_cm'].real AS height_cm,
    f['weight_kg_start'].real AS weight_kg_start,
    f['resting_hr_baseline'].int AS resting_hr_baseline,
    f['goal_type'].text AS goal_type,
    f['dietary_preference'].text AS dietary_preference,
    f['signup_ts'].time AS signup_ts,
    f['gender'].text AS gender,
    f['fitness_level'].text AS fitness_level,
    f['goal'].text AS goal,
    f['time_available_minutes'].int AS time_available_minutes,
    f['calorie_target'].int AS calorie_target
FROM wire_values
WHERE stream_name = 'fitness:users'
