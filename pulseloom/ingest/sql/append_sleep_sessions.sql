-- uses: new_sleep_sessions
SELECT
    seq, session_id, user_id, device_id, start_ts, end_ts, quality,
    unnest(sleep_stage_breakdown),
    awakenings
FROM new_sleep_sessions
