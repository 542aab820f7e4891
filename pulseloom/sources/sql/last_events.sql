SELECT
    seq,
    row_number() OVER (ORDER BY seq DESC) AS recency,
    event_id, user_id, activity_type, heart_rate_bpm, step_increment, event_ts
FROM (SELECT DISTINCT * FROM fitness_events)
QUALIFY recency <= 30
