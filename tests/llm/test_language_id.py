"""Tests for language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.language_id import fit_languages, identify_languages

LABELLED_TEXT_SCHEMA = "lang STRING, text STRING"
ALPHABETS = ["abcdefghiklmnoprstu"] * 9 + ["абвгдежзик", "中文字語言學習"]


def make_multilingual_texts(seed, count, words):
    """Yield texts in 11 languages, too many for a one-byte filter cell. The first has the most syllables and texts."""
    rng = random.Random(seed)
    for lang_index, alphabet in enumerate(ALPHABETS):
        lang_rng = random.Random(lang_index)
        syllables = [
            "".join(lang_rng.choices(alphabet, k=lang_rng.randint(2, 3)))
            for _ in range(12 if lang_index else 60)
        ]
        for _ in range(count if lang_index else 3 * count):
            yield f"l{lang_index}", " ".join(
                "".join(rng.choices(syllables, k=rng.randint(1, 3)))
                for _ in range(words)
            )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, f"{text} quixy") for lang, text in make_multilingual_texts(0, 20, 50)
    ]
    return with_conflicting_columns(
        create_df(
            spark,
            [*rows, (None, "ωωω"), ("l1", None), ("mute", "123")],
            LABELLED_TEXT_SCHEMA,
        ),
        "gram",
        "uses",
    )


@pytest.fixture(scope="module")
def filters(training):
    return fit_languages(training)


def compute_accuracy(spark, filters, words):
    predictions = identify_languages(
        create_df(spark, make_multilingual_texts(1, 30, words), LABELLED_TEXT_SCHEMA),
        filters,
    )
    return np.mean(
        [
            lang == predicted
            for lang, predicted in to_sorted_tuples(predictions, "lang", "lang_pred")
        ]
    )


def test_identifies_short_held_out_texts(spark, filters):
    assert (
        filters.slices.shape == (2, 2**20)
        and compute_accuracy(spark, filters, words=3) >= 0.98
    )


def test_corrects_for_false_positives_in_saturated_filters(spark, training):
    saturated_filters = fit_languages(training, cell_bits=12)
    assert (
        saturated_filters.false_positive_rates[0] > 0.7
        and compute_accuracy(spark, saturated_filters, words=60) >= 0.9
    )
    rng = random.Random(2)
    unknown_lang_text = " ".join(
        "".join(chr(rng.randrange(0xAC00, 0xD000)) for _ in range(5))
        for _ in range(5000)
    )
    assert (
        identify_languages(
            create_df(spark, [(None, unknown_lang_text)], LABELLED_TEXT_SCHEMA),
            saturated_filters,
        )
        .first()
        .score
        < 0.05
    )


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, filters):
    samples = dict(make_multilingual_texts(3, 1, 100))
    long_text = f"{samples['l1']} " * 3000 + f"{samples['l2']} ".upper() * 6000
    rows = [
        ("und", None),
        ("und", ""),
        ("und", "12 ... 🙂"),
        ("l0", "ωωω"),
        ("l9", samples["l9"]),
        ("l2", long_text),
    ] * 2
    predictions = identify_languages(
        with_conflicting_columns(
            create_df(spark, rows, LABELLED_TEXT_SCHEMA), "lang_pred", "score"
        ),
        filters,
    )
    results = to_sorted_tuples(predictions, "lang", "lang_pred", "score")
    assert [predicted for _, predicted, _ in results] == sorted(
        lang for lang, _ in rows
    )
    assert all(
        score == 0 if lang in ("und", "l0") else 0.5 < score <= 1
        for lang, _, score in results
    )


def test_handles_empty_input_and_empty_training_set(spark, filters):
    empty_docs = create_df(spark, [], LABELLED_TEXT_SCHEMA)
    assert identify_languages(empty_docs, filters).isEmpty()
    assert to_sorted_tuples(
        identify_languages(
            create_df(spark, [("x", "text")], LABELLED_TEXT_SCHEMA),
            fit_languages(empty_docs),
        )
    ) == [("x", "text", "und", 0.0)]
