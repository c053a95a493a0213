"""Tests for exact deduplication against a reference implementation that groups by normalized text."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    numbered,
    with_conflicting_columns,
)
from tests.support.results import to_sorted_tuples
from wayfold.llm.exact_dedup import (
    DigestIndex,
    deduplicate,
    deduplicate_corpus,
    text_digests,
)
from wayfold.llm.perfect_hash import PerfectHash


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("count", [0, 1, 2, 17, 20_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) < 4 * count + 100


def test_keeps_smallest_id_among_duplicates(any_session):
    long_text = "many words " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        "a  b",
        "a\n\t b",
        " a b",
        "a b ",
        long_text,
        long_text + "x",
        long_text,
        *["hot"] * 150,
    ]
    rows = numbered(random.Random(1), texts + [f"text {i % 200}" for i in range(300)])
    docs = with_conflicting_columns(
        create_df(any_session, [*rows, rows[0], rows[30], (None, "one")]),
        "digest",
        "kept",
        "shard",
    )
    result = deduplicate_corpus(docs).toArrow()
    assert to_sorted_tuples(result.drop_columns("seen_before")) == brute_force_dedup(
        rows
    )
    assert set(result["seen_before"].to_pylist()) == {True, False}


def test_saved_history_takes_precedence_over_later_batches(spark, output):
    DigestIndex.build(
        text_digests(create_df(spark, [(50, "old"), (60, "old"), (70, "other")]))
    ).save(output)
    history = DigestIndex.load(spark, output)
    first_result = deduplicate(
        text_digests(create_df(spark, [(1, "old"), (8, "new"), (9, "new")])), history
    )
    assert to_sorted_tuples(first_result, "doc_id", "keep_id", "kept") == [
        (1, 50, False),
        (8, 8, True),
        (9, 8, False),
    ]
    second_result = deduplicate(
        text_digests(create_df(spark, [(2, "new"), (3, "other"), (4, "newer")])),
        history.extended(first_result),
    )
    assert to_sorted_tuples(second_result, "doc_id", "keep_id") == [
        (2, 8),
        (3, 70),
        (4, 4),
    ]


def test_lookup_compares_full_digest_and_shares_shards_across_tasks(spark):
    digests = [(doc_id, bytes(31) + bytes([doc_id])) for doc_id in range(200)]
    schema = "doc_id BIGINT, digest BINARY"
    index = DigestIndex.build(create_df(spark, digests[:100], schema), shard_digests=7)
    result = index.look_up(create_df(spark, digests, schema), task_digests=3)
    assert to_sorted_tuples(result, "doc_id", "winner") == [
        (doc_id, doc_id if doc_id < 100 else None) for doc_id in range(200)
    ]


def test_handles_empty_corpus_and_empty_history(spark):
    assert deduplicate_corpus(create_df(spark, [])).isEmpty()
    empty_index = DigestIndex.build(text_digests(create_df(spark, [])))
    result = deduplicate(
        text_digests(create_df(spark, [(1, None), (2, "")])), empty_index
    )
    assert to_sorted_tuples(result, "keep_id", "seen_before") == [(1, False)] * 2
