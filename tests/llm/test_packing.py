"""Tests for record packing and bucketing, text chunking and word splitting."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import words_of
from tests.support.results import to_sorted_tuples
from wayfold.llm.packing import BLOCK_SCHEMA, Buckets
from wayfold.llm.words import Letters, Words, chunk_slices, split_words

TEXTS_STRATEGY = st.lists(st.none() | st.text(" \t\n\x0b\x1caÉ. ", max_size=12))


@pytest.mark.parametrize("buckets", [Buckets(5), Buckets(3, shuffles=3)])
def test_bucketing_preserves_records_and_colocates_keys(spark, buckets):
    rng = np.random.default_rng(0)
    records = np.stack(
        [
            rng.integers(-50, 50, 2000),
            rng.integers(-(2**63), 2**63, 2000),
            np.zeros(2000, int),
        ]
    )
    blocks = pa.concat_tables(
        buckets.pack(batch) for batch in np.array_split(records, [0, 1, 700], axis=1)
    )

    def add_bucket_label(bucket):
        return pa.table(
            [*bucket, np.full(bucket.shape[1], bucket[0].min())],
            ["key", "value", "zero", "label"],
        )

    blocks_df = spark.createDataFrame(blocks, BLOCK_SCHEMA).repartition(4)
    result = buckets.apply(
        blocks_df,
        add_bucket_label,
        "key BIGINT, value BIGINT, zero BIGINT, label BIGINT",
    ).toArrow()
    assert to_sorted_tuples(result, "key", "value", "zero") == sorted(
        map(tuple, records.T.tolist())
    )
    assert len(set(to_sorted_tuples(result, "key", "label"))) == 100
    assert (
        len(set(to_sorted_tuples(result, "label")))
        > buckets.fan_out**buckets.shuffles / 2
    )


@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_chunks_cover_all_texts_in_order(texts, size):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), size)
        for text in texts[chunk]
    ] == texts


@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    assert split_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).to_pylist() == list(map(words_of, texts))


def test_letters_folds_case_and_strips_non_letters():
    words = Words.of(pa.array(["Él.an 42 x", None]))
    assert Letters.of(words.distinct).spellings().to_pylist() == ["élan", "", "x"]
