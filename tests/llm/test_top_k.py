"""Test top-k search against a brute-force reference that uses Python's arbitrary-precision integers."""

import random

import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.top_k import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
INT64_MAX = 2**63 - 1


def brute_force_top_k(queries, corpus, k):
    def score(left, right):
        return max(-INT64_MAX, min(INT64_MAX, sum(a * b for a, b in zip(left, right))))

    results = []
    for query_id, query in sorted(queries):
        top_k = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    "tiling", [{}, {"block_rows": 7, "shard_rows": 15, "fan_in": 3}]
)
def test_matches_brute_force_with_ties_nulls_and_duplicates(spark, tiling):
    rng = random.Random(0)
    vectors = (
        [[rng.randint(-3, 3) for _ in range(4)] for _ in range(200)]
        + [[3, 3, 3, 3]] * 100
        + [[], [9], [1] * 900]
    )
    corpus = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))
    queries = corpus[::17] + corpus[-3:]
    edge_cases = [(None, [9, 9, 9, 9]), (1000, None), corpus[0], corpus[250]]
    corpus_df = with_conflicting_columns(
        create_df(spark, corpus + edge_cases, VECTOR_SCHEMA),
        "shard",
        "block",
        "score",
        "rank",
    )
    result_df = top_inner_products(
        create_df(spark, queries + edge_cases[:3], VECTOR_SCHEMA), corpus_df, **tiling
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(queries, corpus, 10)


@pytest.mark.parametrize("size", [2**7 - 7, 2**11, 2**12, 2**15 - 7, 2**29, 2**40])
def test_scores_are_exact_at_numeric_type_boundaries(spark, size):
    rows = [(i, [size + i, size - 3 * i, (-1) ** i * size]) for i in range(8)]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df)
    ) == brute_force_top_k(rows, rows, 10)


def test_multi_tile_shards_with_ascending_descending_and_tied_scores(spark):
    rng = random.Random(1)
    corpus_size = 5000 * spark.sparkContext.defaultParallelism
    corpus = [
        (vec_id, [vec_id, rng.randint(-500, 500), int(vec_id % 3 == 0)])
        for vec_id in range(corpus_size)
    ]
    directions = [[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [1, 90, -7]]
    expected = [
        brute_force_top_k([(-1, direction)], corpus, 10) for direction in directions
    ]
    queries = [(query_id, directions[query_id % 6]) for query_id in range(-600, 0)]
    result_df = top_inner_products(
        create_df(spark, queries, VECTOR_SCHEMA),
        create_df(spark, corpus, VECTOR_SCHEMA),
    )
    assert to_sorted_tuples(result_df) == [
        (query_id, *row[1:])
        for query_id, _ in queries
        for row in expected[query_id % 6]
    ]


def test_duplicate_ids_keep_smallest_vector(spark):
    vectors_df = create_df(
        spark,
        [(1, [5, 5]), (1, [2, 9]), (1, [2, 3]), (2, [7, 1]), (2, [1, None])],
        VECTOR_SCHEMA,
    )
    assert to_sorted_tuples(top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [float("-inf")],
    ]
    rows = list(enumerate([[0.5, -0.0001, 0.0009], [], *invalid_vectors]))
    result_df = quantize(
        create_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )
    assert to_sorted_tuples(result_df) == [(0, [512, -1, 0]), (1, [])]


def test_handles_self_matches_and_empty_inputs(spark):
    single_row_df = create_df(spark, [(1, [2])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert to_sorted_tuples(
        top_inner_products(single_row_df, single_row_df, exclude_own_id=False)
    ) == [(1, 1, 1, 4)]
    for queries_df, corpus_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_inner_products(queries_df, corpus_df).isEmpty()
