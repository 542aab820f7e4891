SELECT DISTINCT
    event_id, user_id, device_id, activity_type,
    trunc(60 * activity_duration_min)::BIGINT AS duration_s,
    distance_m, heart_rate_bpm,
    calories_burned AS step_calories,
    gps_lat, gps_lon, step_increment,
    event_ts AT TIME ZONE 'UTC' AS event_ts
FROM minute_events
