WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
),
windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 48)) AS place,
        unnest([array_to_string(words[start:start + 49], ' ') FOR start IN range(1, len(words) - 48)])
            AS passage
    FROM split
),
repeats AS (
    SELECT doc_id, place, true AS repeated
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
judged AS (
    SELECT
        *, count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM places
    LEFT JOIN repeats USING (doc_id, place)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
