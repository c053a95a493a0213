-- The ten highest integer inner products of every hundredth embedding with the others.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM (
    SELECT
        one.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(one.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors AS one JOIN vectors AS other ON one.vec_id % 100 = 0 AND one.vec_id <> other.vec_id
)
QUALIFY rank <= 10
