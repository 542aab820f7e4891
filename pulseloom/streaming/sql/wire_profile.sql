SELECT
    stream_name,
    field.key AS field_name,
    count(*) AS present_count,
    deliveries - count(*) AS absent_count,
    count(*) FILTER (coalesce(field.value, '') IN ('', 'None')) AS blank_count,
    coalesce(max(length(field.value)), 0) AS max_chars,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM (SELECT stream_name, seq, unnest(map_entries(entry_fields)) AS field FROM wire_entries)
JOIN (SELECT stream_name, count(*) AS deliveries FROM wire_entries GROUP BY ALL) USING (stream_name)
GROUP BY stream_name, field.key, deliveries
