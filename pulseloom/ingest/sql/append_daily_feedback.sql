-- uses: new_feedback_events
SELECT
    seq, feedback_id, user_id, event_ts, event_ts::DATE AS event_date,
    mood, energy, perceived_exertion, soreness_level
FROM new_feedback_events AS entry
WHERE NOT EXISTS (
    FROM feedback_events AS other
    WHERE other.user_id = entry.user_id AND other.event_ts::DATE = entry.event_ts::DATE
) AND NOT EXISTS (
    FROM new_feedback_events AS other
    WHERE other.user_id = entry.user_id AND other.event_ts::DATE = entry.event_ts::DATE
        AND other.seq < entry.seq
)
