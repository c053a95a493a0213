"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and the corpus into shards. Each task multiplies one block by one shard, tile by
tile, and keeps only the scores that improve a query's running top-k. The per-shard results for each query are then
merged by tree aggregation. Nothing is broadcast or collected, and a task holds at most one block, shard and tile.

Each shard is shuffled once per block, and each block once per shard. To minimize shuffle size, both are as large as
task memory allows for the vector dimension, and components are cast to the narrowest integer type that fits them all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfold.llm.arrays import to_list_array, run_offsets

# Limit on vector components plus top-k entries per block or shard.
_MAX_MATRIX_ELEMENTS = 1 << 23
_TILE_QUERIES, _TILE_VECTORS = 256, 2048
# A tile with more than this many candidates per top-k slot is pruned to its own top-k before sorting.
_SORT_CANDIDATES_PER_RANK = 4
_INTEGER_BITS = {"TINYINT": 7, "SMALLINT": 15, "INT": 31, "BIGINT": 63}
_EXACT_BITS = {np.float32: 24, np.float64: 53, np.int64: 63}
_TOP_K_SCHEMA = (
    "query_id BIGINT, shard BIGINT, best ARRAY<STRUCT<loss: BIGINT, vec_id: BIGINT>>"
)
_MAX_SCORE = 2**63 - 1


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id, vector`, quantizing each component `x` of `embedding` to `floor(scale * x)`.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(CAST(x AS DOUBLE)) < CAST('Infinity' AS DOUBLE))"
    vector_expr = (
        f"transform(embedding, x -> floor({scale} * CAST(x AS DOUBLE))) AS vector"
    )
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    block_rows: int = 131_072,
    shard_rows: int = 131_072,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` highest-scoring corpus vectors per query as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id` and an integer array `vector`. Ties are broken by the smaller id. Shorter vectors are
    zero-padded, null components are treated as zero, and scores that overflow 64 bits are clamped. Rows with a null id
    or vector are dropped, duplicate ids keep their lexicographically smallest vector, and other columns are ignored.
    Blocks and shards hold about `block_rows` and `shard_rows` rows, or fewer for high-dimensional vectors.
    """
    if min(k, block_rows, shard_rows, fan_in - 1) < 1:
        raise ValueError(
            "k, block_rows and shard_rows must be at least 1, and fan_in at least 2"
        )
    query_vectors = _Vectors.of(queries)
    corpus_vectors = _Vectors.of(corpus)
    width = max(min(query_vectors.width, corpus_vectors.width), 1)
    # When excluding self-matches, keep one extra candidate in case the query matches itself.
    num_candidates = k + exclude_own_id
    max_rows = max(_MAX_MATRIX_ELEMENTS // (width + 2 * num_candidates), 1)
    num_blocks = max(math.ceil(query_vectors.count / min(block_rows, max_rows)), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(corpus_vectors.count / min(shard_rows, max_rows)),
        math.ceil(parallelism / num_blocks),
    )

    def partition_and_replicate(
        vectors: _Vectors,
        partition_key: str,
        num_partitions: int,
        replica_key: str,
        num_replicas: int,
    ):
        vector_expr = f"CAST(slice(vector, 1, {width}) AS ARRAY<{vectors.component_type}>) AS vector"
        key_exprs = (
            f"pmod(xxhash64(vec_id), {num_partitions}) AS {partition_key}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_key}",
        )
        return (
            vectors.rows.selectExpr("vec_id", vector_expr)
            .selectExpr("*", *key_exprs)
            .groupBy("block", "shard")
        )

    cogrouped = partition_and_replicate(
        query_vectors, "block", num_blocks, "shard", num_shards
    ).cogroup(
        partition_and_replicate(
            corpus_vectors, "shard", num_shards, "block", num_blocks
        )
    )
    candidates = cogrouped.applyInArrow(
        partial(_search_shard, num_candidates, width), _TOP_K_SCHEMA
    )
    while num_shards > 1:
        merge_expr = expr(
            f"slice(sort_array(flatten(collect_list(best))), 1, {num_candidates}) AS best"
        )
        candidates = candidates.groupBy(
            "query_id", expr(f"shard DIV {fan_in} AS shard")
        ).agg(merge_expr)
        num_shards = math.ceil(num_shards / fan_in)
    neighbors_expr = (
        "filter(best, found -> found.vec_id != query_id)" if exclude_own_id else "best"
    )
    ranked = candidates.selectExpr(
        "query_id", f"posexplode(slice({neighbors_expr}, 1, {k})) AS (place, found)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "-found.loss AS score"
    )


@dataclass(frozen=True)
class _Vectors:
    """An input's valid rows, with their count, maximum dimension, and the narrowest type that fits all components."""

    rows: DataFrame
    count: int
    width: int
    component_type: str

    @classmethod
    def of(cls, df: DataFrame) -> _Vectors:
        rows = df.selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "CAST(vector AS ARRAY<BIGINT>) AS vector",
        ).dropna()
        magnitude_expr = "greatest(array_max(vector), ~array_min(vector))"
        stats = rows.selectExpr(
            "count(*)", "max(size(vector))", f"max({magnitude_expr})"
        )
        count, width, max_magnitude = (value or 0 for value in stats.first())
        return cls(
            rows,
            count,
            width,
            next(
                name for name, bits in _INTEGER_BITS.items() if max_magnitude < 2**bits
            ),
        )


def _search_shard(k: int, width: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's sorted top-k matches in the shard as `loss` (the negated score) and `vec_id`."""
    if not len(block) or not len(shard):
        return pa.table({})
    (query_ids, queries), (vector_ids, vectors) = _to_matrix_by_id(
        block, width
    ), _to_matrix_by_id(shard, width)
    exact_dtype, k = _choose_exact_dtype(queries, vectors), min(k, len(vector_ids))
    queries, vectors = queries.astype(exact_dtype), vectors.astype(exact_dtype)
    query_batches = np.split(queries, range(_TILE_QUERIES, len(queries), _TILE_QUERIES))
    scores, indices = (
        np.vstack(parts).ravel()
        for parts in zip(
            *(_find_top_k_vectors(batch, vectors, k) for batch in query_batches)
        )
    )
    top_matches = pa.StructArray.from_arrays(
        [-scores, vector_ids[indices]], ["loss", "vec_id"]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": pa.repeat(shard["shard"][0], len(query_ids)),
            "best": to_list_array(top_matches, np.full(len(query_ids), k)),
        }
    )


def _to_matrix_by_id(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of their vectors."""
    ids = table["vec_id"].to_numpy()
    padded = pc.list_slice(table["vector"], 0, width, return_fixed_size_list=True)
    vectors = pc.list_flatten(padded).fill_null(0).to_numpy().reshape(-1, width)
    _, first_indices = np.unique(ids, return_index=True)
    if len(first_indices) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        first_indices = order[run_offsets(ids[order])[:-1]]
    return ids[first_indices], vectors[first_indices]


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that represents all partial sums exactly, using the product of norms as their bound."""
    squared_norms = (
        np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64).max()
        for matrix in (left, right)
    )
    bound = 1.001 * math.sqrt(math.prod(squared_norms))
    return next(
        (dtype for dtype, bits in _EXACT_BITS.items() if bound < 2**bits), object
    )


def _find_top_k_vectors(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` scores in descending order and their vector indices. Ties go to the lower index."""
    scores = np.full((len(queries), k), ~_MAX_SCORE)
    indices = np.zeros((len(queries), k), np.int64)
    top_k_query_indices = np.arange(len(queries)).repeat(k)
    for start in range(0, len(vectors), _TILE_VECTORS):
        tile = queries @ vectors[start : start + _TILE_VECTORS].T
        if tile.dtype == object:
            tile = tile.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        candidate_mask = tile > scores[:, -1:].astype(tile.dtype)
        if np.count_nonzero(candidate_mask) > _SORT_CANDIDATES_PER_RANK * scores.size:
            candidate_mask &= _top_k_mask(tile, k)
        rows, columns = np.divmod(np.flatnonzero(candidate_mask), tile.shape[1])

        query_indices = np.append(top_k_query_indices, rows)
        merged_scores = np.append(scores, tile[rows, columns].astype(np.int64))
        order = np.lexsort((~merged_scores, query_indices))
        top_k_positions = order[
            run_offsets(query_indices[order])[:-1, None] + np.arange(k)
        ]
        scores = merged_scores[top_k_positions]
        indices = np.append(indices, start + columns)[top_k_positions]
    return scores, indices


def _top_k_mask(tile: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` largest values in each row. Ties go to the lower column index."""
    kth_largest = np.partition(tile, -k, axis=1)[:, -k, None]
    is_above = tile > kth_largest
    is_tied = tile == kth_largest
    return is_above | (
        is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    )
