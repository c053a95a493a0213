-- The classes of documents linked by sharing three quarters of their five-word shingles.
-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id,
        string_agg(translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM document_words
    QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id AS here, other.doc_id AS there
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY here, there, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, n_shingles, min(here) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
