-- Every document without the words inside a run of 50 that a document with a smaller id has too.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
places AS (
    SELECT doc_id, place, words[place] AS word,
           CASE WHEN place + 49 <= len(words) THEN array_to_string(words[place:place + 49], ' ') END AS run
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts)
),
judged AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM places)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
