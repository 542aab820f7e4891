WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS position, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
ngrams AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS size,
           array_to_string(words[start:start + 9], ' ') AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
    WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT position, start, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM texts, (SELECT DISTINCT size FROM ngrams),
         unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE NOT is_item
),
hits AS (
    SELECT position, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM windows JOIN ngrams USING (passage, size),
         unnest(range(start, start + size)) AS covered(word)
    GROUP BY position
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (position)
WHERE NOT is_item
