SELECT DISTINCT
    seq, event_id, user_id, activity_type,
    CASE WHEN activity_type IN ('running', 'cycling') AND duration_s <> 0
        THEN distance_m / 1000 / (duration_s / 3600) END AS speed_kmh,
    trunc(
        CASE activity_type
            WHEN 'walking' THEN 3.5 WHEN 'running' THEN 8 WHEN 'cycling' THEN 6
            WHEN 'strength' THEN 5 WHEN 'yoga' THEN 2.5
        END::DOUBLE * 70 * (duration_s / 3600) * 1.05::DOUBLE
    )::BIGINT AS met_calories
FROM fitness_events
