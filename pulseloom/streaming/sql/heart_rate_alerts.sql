-- uses: user_physiology
SELECT DISTINCT
    seq, user_id, event_ts, activity_type, heart_rate_bpm, max_hr_estimate,
    heart_rate_bpm - max_hr_estimate AS excess_bpm
FROM fitness_events JOIN user_physiology USING (user_id)
WHERE heart_rate_bpm > max_hr_estimate
