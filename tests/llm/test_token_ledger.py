"""Tests for incrementally maintained token totals against a full recount after each batch."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_df, with_conflicting_columns, words_of
from tests.support.faults import stopped_before_marking
from tests.support.results import to_sorted_tuples
from wayfold.llm.pieces import PieceTokenizer
from wayfold.llm.token_ledger import TokenLedger, WordCounter

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, text STRING"
WORD_COUNTERS = [WordCounter()]


def compute_expected_totals(corpus):
    doc_counts, token_counts = Counter(), Counter()
    for source, lang, text in corpus.values():
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(words_of(text))
    return {
        (*group, "words", doc_counts[group], token_counts[group])
        for group in doc_counts
    }


def test_totals_reflect_inserts_updates_and_deletes(spark, output):
    rng, ledger, corpus = random.Random(0), TokenLedger(spark, output), {}
    texts = [None, "", "one", "two  words", "many " * 100_000]
    for batch_id in (0, 1, 5, 6):
        upserts = {
            doc_id: (
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                rng.choice(texts),
            )
            for doc_id in rng.sample(range(25), 12)
        }
        deletes = rng.sample(range(30), 8)
        rows = [(doc_id, *values) for doc_id, values in upserts.items()]
        docs = with_conflicting_columns(
            create_df(
                spark, [*rows, *rows[:3], (None, "a", "en", "no id")], DOCUMENT_SCHEMA
            ),
            "n_tokens",
            "batch",
        )
        assert ledger.commit(
            batch_id,
            WORD_COUNTERS,
            docs,
            create_df(spark, zip([*deletes, *deletes, None]), "doc_id BIGINT"),
        )
        corpus = {
            doc_id: values
            for doc_id, values in (corpus | upserts).items()
            if doc_id not in deletes
        }
        assert set(to_sorted_tuples(ledger.totals())) == compute_expected_totals(corpus)


def test_batch_is_counted_exactly_once_after_interruption_or_replay(spark, output):
    ledger = TokenLedger(spark, output)
    docs = create_df(spark, [(1, "a", "en", "two words")], DOCUMENT_SCHEMA)
    with stopped_before_marking("batch=2/_COMPLETE"):
        ledger.commit(2, WORD_COUNTERS, docs.withColumn("doc_id", lit(9)))
    assert ledger.totals().isEmpty()
    assert (
        ledger.commit(2, WORD_COUNTERS, docs)
        and not ledger.commit(2, WORD_COUNTERS, docs)
        and ledger.commit(3, WORD_COUNTERS)
    )
    assert to_sorted_tuples(TokenLedger(spark, output).totals()) == [
        ("a", "en", "words", 1, 2)
    ]
    with pytest.raises(ValueError, match="above the earlier"):
        ledger.commit(1, WORD_COUNTERS, docs)


def test_totals_are_per_tokenizer_version_and_recount_replaces_previous_counts(
    spark, output
):
    ledger = TokenLedger(spark, output)
    tokenizer = PieceTokenizer()
    docs = create_df(
        spark, [(1, "a", "en", "the end."), (2, "a", "en", "the")], DOCUMENT_SCHEMA
    )
    ledger.commit(0, [tokenizer, *WORD_COUNTERS], docs)
    ledger.commit(1, [tokenizer], docs.filter("doc_id = 1"))
    assert to_sorted_tuples(
        ledger.totals(), "tokenizer", "n_documents", "n_tokens"
    ) == [(tokenizer.version, 2, 4), ("words", 1, 1)]


def test_skips_closed_period_journals_and_recovers_from_interrupted_close(
    spark, output
):
    def make_batch(*rows):
        return create_df(
            spark,
            [(doc_id, "a", None, "word " * num_words) for doc_id, num_words in rows],
            DOCUMENT_SCHEMA,
        )

    ledger = TokenLedger(spark, output, period=2)
    ledger.commit(0, WORD_COUNTERS, make_batch((1, 1), (2, 2), (3, 3)))
    ledger.commit(1, WORD_COUNTERS, make_batch((1, 10)), deletes=make_batch((2, 0)))
    # Corrupt the closed period's journal so that any attempt to read it fails.
    for path in Path(output, "journal").rglob("*.parquet"):
        path.write_text("not Parquet")
    # The ledger keeps its original period even when reopened with a different one.
    ledger = TokenLedger(spark, output, period=5)
    ledger.commit(2, WORD_COUNTERS, make_batch((3, 30)))
    with stopped_before_marking("batch=3/_COMPLETE"):
        ledger.commit(3, WORD_COUNTERS, make_batch((1, 999), (9, 9)))
    ledger.commit(4, WORD_COUNTERS, make_batch((4, 400)))
    ledger.commit(5, WORD_COUNTERS, deletes=make_batch((1, 0), (2, 0), (9, 0)))
    assert to_sorted_tuples(ledger.totals()) == [("a", None, "words", 2, 430)]
