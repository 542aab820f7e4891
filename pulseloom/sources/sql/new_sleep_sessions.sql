-- uses: wire_values
SELECT
    seq,
    f['session_id'].text AS session_id,
    f['user_id'].text AS user_id,
    f['device_id'].text AS device_id,
    f['start_ts'].time AS start_ts,
    f['end_ts'].time AS end_ts,
    f['quality'].real AS quality,
    from_json(
        try_cast(replace(replace(f['sleep_stage_breakdown'].text, '''', '"'), 'None', 'null') AS JSON),
        '{"light": "DOUBLE", "deep": "DOUBLE", "rem": "DOUBLE"}'
    ) AS sleep_stage_breakdown,
    f['awakenings'].int AS awakenings
FROM wire_values ANTI JOIN sleep_sessions USING (seq)
WHERE stream_name = 'fitness:sleep'
