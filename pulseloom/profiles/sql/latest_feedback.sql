SELECT
    user_id,
    seq,
    event_ts,
    mood AS recent_mood,
    perceived_exertion AS recent_exertion,
    soreness_level AS recent_soreness
FROM feedback_events
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC NULLS LAST, seq DESC) = 1
