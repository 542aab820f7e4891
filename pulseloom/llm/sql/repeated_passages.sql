WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS position, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT position, start, md5(array_to_string(words[start:start + 34], ' ')) AS passage
    FROM texts, unnest(range(1, len(words) - 33)) AS starts(start)
),
repeated AS (
    SELECT position, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
),
removed AS (
    SELECT position, list(DISTINCT word) AS gone
    FROM repeated, unnest(range(start, start + 35)) AS covered(word)
    GROUP BY position
)
SELECT doc_id, len(words) AS n_words, coalesce(len(gone), 0) AS n_removed,
       sha256(coalesce(array_to_string(
           list_filter(words, lambda word, i: NOT list_contains(coalesce(gone, []), i)), ' '
       ), '')) AS kept_sha256
FROM texts LEFT JOIN removed USING (position)
