-- Each document without the words that lie in a run of 20 which also starts earlier.
-- uses: document_words
WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (own ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM document_words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
