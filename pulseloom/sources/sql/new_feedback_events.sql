-- uses: wire_values
SELECT
    seq,
    f['feedback_id'].text AS feedback_id,
    f['user_id'].text AS user_id,
    f['event_ts'].time AS event_ts,
    f['mood'].int AS mood,
    f['energy'].int AS energy,
    f['perceived_exertion'].int AS perceived_exertion,
    f['soreness_level'].int AS soreness_level
FROM wire_values ANTI JOIN feedback_events USING (seq)
WHERE stream_name = 'fitness:feedback'
