WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, position, word, list(word) OVER ahead AS words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, position, word,
           len(words) = 20 AND row_number() OVER (PARTITION BY words ORDER BY doc_id, position) > 1 AS is_later
    FROM windows
), covered AS (
    SELECT doc_id, position, word,
           bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
