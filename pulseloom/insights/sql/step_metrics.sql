SELECT DISTINCT
    event_id,
    user_id,
    (step_increment * 0.78)::DOUBLE AS step_distance_m,
    (step_increment * 0.04)::DOUBLE AS step_kcal,
    step_increment AS cadence_spm,
    activity_type IS NOT DISTINCT FROM 'rest' AS sedentary_flag
FROM minute_events
