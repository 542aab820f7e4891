-- uses: latest_week
SELECT
    user_id,
    week_start,
    workout_count::VARCHAR AS workouts,
    format('{:,}', step_increment) AS total_steps,
    round_even(avg_hr, 0)::BIGINT::VARCHAR AS avg_heart_rate,
    round_even(avg_duration_s / 60, 0)::BIGINT::VARCHAR AS avg_duration_min
FROM latest_week
