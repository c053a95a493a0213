"""Tests for apportionment against a seat-by-seat reference allocation, and for source mixes against their targets."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import create_df, with_conflicting_columns, words_of
from tests.support.results import to_sorted_tuples
from wayfold.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from wayfold.llm.mixing import MixConfig, apply_mix_plan, plan_mix

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, shard_blocks=100)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["B"] * 600
        + ["a"] * 300
        + ["é"] * 300
        + ["Ａ"] * 20
        + ["🙂"] * 200
        + [None] * 200
    )
    generated_rows = [("word " * rng.randrange(1, 200), source) for source in sources]
    edge_cases = [(None, "a"), ("", "🦊 empty"), ("word\n" * 50_000, "é")]
    return [(doc_id, *row) for doc_id, row in enumerate(generated_rows + edge_cases)]


@given(
    st.integers(0, 200),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 80)), max_size=8),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(seats, parties):
    quotients = [
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, limit) in enumerate(parties)
        for seat in range(limit if votes else 0)
    ]
    expected = Counter(party for _, party in sorted(quotients)[:seats])
    result = allocate_sainte_lague(
        seats, [votes for votes, _ in parties], [limit for _, limit in parties]
    )
    assert result == [expected[party] for party in range(len(parties))]


def test_redistributes_excess_until_all_shares_are_within_caps():
    assert allocate_capped_shares(
        Fraction(100), [5, 2, 1, 2, 0], [10, 30, 90, 90, 90]
    ) == [10, 30, 20, 40, 0]
    assert allocate_capped_shares(Fraction(100), [1, 1], [10, 20]) == [10, 20]


def test_source_totals_are_within_three_blocks_of_targets(spark, rows):
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[3], (None, "no id", "a")], DOCUMENT_SCHEMA),
        "size",
        "taken",
        "start",
    )
    plan = plan_mix(docs, RECIPE).toArrow()
    assert to_sorted_tuples(plan, "doc_id", "size") == [
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    ]
    assert all(
        0 <= sampled_size <= 2 * size
        for size, sampled_size in to_sorted_tuples(plan, "size", "taken")
    )

    sizes, sampled_sizes = Counter(), Counter()
    for source, size, sampled_size in to_sorted_tuples(plan, "source", "size", "taken"):
        sizes[source] += size
        sampled_sizes[source] += sampled_size
    source_order = ["B", "a", "é", "Ａ", "🙂", "🦊 empty", None]
    shares = allocate_capped_shares(
        Fraction(3, 2) * sizes.total(),
        [5, 2, 1, 5, 2, 1, 5],
        [2 * sizes[name] for name in source_order],
    )
    expected = {
        (source, sizes[source], float(share))
        for source, share in zip(source_order, shares)
    }
    assert set(to_sorted_tuples(plan, "source", "source_size", "target")) == expected
    block_size = sizes.total() // (1024 * len(source_order))
    assert all(
        abs(sampled_sizes[source] - target) <= 3 * block_size
        for source, _, target in expected
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    baseline = to_sorted_tuples(
        plan_mix(create_df(spark, rows, DOCUMENT_SCHEMA), RECIPE)
    )
    assert baseline == to_sorted_tuples(
        plan_mix(create_df(spark, rows[::-1], DOCUMENT_SCHEMA, partitions=7), RECIPE)
    )
    assert baseline != to_sorted_tuples(
        plan_mix(create_df(spark, rows, DOCUMENT_SCHEMA), replace(RECIPE, seed=1))
    )


def test_mix_upsamples_whole_documents_by_named_source_weights(spark):
    rows = [
        (doc_id, "ten words " * 5, source)
        for doc_id, source in enumerate(["a"] * 10 + ["b"] * 20 + ["c"] * 10)
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[0]], DOCUMENT_SCHEMA), "copies"
    )
    mixed = apply_mix_plan(docs, plan_mix(docs, MixConfig({"a": 9, "b": 1}))).toArrow()
    assert mixed.column_names == docs.columns
    assert to_sorted_tuples(mixed, "doc_id", "text", "source") == sorted(
        rows[:10] * 2 + rows[10:30]
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(create_df(spark, [], DOCUMENT_SCHEMA), RECIPE).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
