SELECT
    user_id, event_ts::DATE AS event_date, seq, feedback_id, event_ts,
    mood, energy, perceived_exertion, soreness_level,
    count(*) OVER same_day - 1 AS dropped
FROM feedback_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW same_day AS (PARTITION BY user_id, event_date)
QUALIFY seq = min(seq) OVER same_day
