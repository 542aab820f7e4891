-- uses: wire_values
SELECT
    seq,
    f['device_id'].text AS device_id,
    f['user_id'].text AS user_id,
    f['device_type'].text AS device_type,
    f['model'].text AS model,
    f['first_seen_ts'].time AS first_seen_ts,
    f['last_seen_ts'].time AS last_seen_ts
FROM wire_values
WHERE stream_name = 'fitness:devices'
