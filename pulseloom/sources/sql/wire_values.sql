-- Each distinct entry with the map f, which reads every field as each type that it might have.
SELECT DISTINCT ON (stream_name, seq)
    stream_name,
    seq,
    map_from_entries([
        (e.key, {
            'text': e.value,
            'int': try_cast(e.value AS BIGINT),
            'real': nullif(try_cast(e.value AS DOUBLE), 'nan'::DOUBLE),
            'flag': CASE e.value WHEN 'True' THEN true WHEN 'False' THEN false END,
            'date': try_cast(e.value AS DATE),
            'time': try_cast(e.value AS TIMESTAMPTZ)
        })
        FOR e IN map_entries(entry_fields) IF e.value <> 'None'
    ]) AS f
FROM wire_entries
