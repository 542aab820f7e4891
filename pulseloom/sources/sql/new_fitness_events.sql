-- uses: wire_values
SELECT
    seq,
    f['event_id'].text AS event_id,
    f['user_id'].text AS user_id,
    f['device_id'].text AS device_id,
    f['activity_type'].text AS activity_type,
    f['duration_s'].int AS duration_s,
    f['distance_m'].real AS distance_m,
    f['heart_rate_bpm'].int AS heart_rate_bpm,
    f['hr_variability'].real AS hr_variability,
    f['spo2_pct'].real AS spo2_pct,
    f['respiration_rate'].int AS respiration_rate,
    f['skin_temp_c'].real AS skin_temp_c,
    f['gsr_us'].real AS gsr_us,
    f['calories_burned'].int AS calories_burned,
    f['indoor'].flag AS indoor,
    f['gps_lat'].real AS gps_lat,
    f['gps_lon'].real AS gps_lon,
    f['step_increment'].int AS step_increment,
    f['event_ts'].time AS event_ts
FROM wire_values ANTI JOIN fitness_events USING (seq)
WHERE stream_name = 'fitness:events'
