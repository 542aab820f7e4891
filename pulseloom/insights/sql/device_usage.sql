-- uses: current_devices
WITH uses AS (
    SELECT DISTINCT 'workout' AS kind, seq, device_id, user_id, event_ts AS ts, heart_rate_bpm
    FROM fitness_events
    UNION ALL
    SELECT 'sleep', seq, device_id, user_id, end_ts, NULL FROM sleep_sessions
)
SELECT
    device_id,
    register.seq IS NOT NULL AS is_registered,
    register.user_id AS owner_id,
    model,
    count(*) FILTER (kind = 'workout') AS event_count,
    count(*) FILTER (kind = 'sleep') AS sleep_count,
    count(*) FILTER (uses.user_id <> register.user_id) AS foreign_rows,
    count(*) FILTER (kind = 'workout' AND heart_rate_bpm IS NULL) AS missing_hr,
    max(ts) AS last_used_ts
FROM uses FULL JOIN current_devices AS register USING (device_id)
WHERE device_id <> ''
GROUP BY ALL
