"""Test the subsequence kernel against its definition and the toxicity model on held-out data. All text is synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.subsequence_svm import DECAY, LENGTHS, MAX_SKIPPED, compute_kernel
from wayfold.llm.toxicity import fit_toxicity, score_toxicity

LABELLED_TEXT_SCHEMA = "doc_id BIGINT, text STRING, toxic INT"
INSULTS = ["numbskull", "blockhead", "nitwit", "dimwad"]
SYLLABLES = ["ma", "lo", "ren", "ti", "sa", "ker", "nu", "he", "ad", "wi", "bl", "im"]


def make_sentence(rng, *extra_words):
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        for _ in range(rng.randint(4, 15))
    ]
    return (
        " ".join(
            rng.sample([*words, *extra_words], len(words) + len(extra_words))
        ).capitalize()
        + "."
    )


def make_labelled_sentences(seed, count):
    rng = random.Random(seed)
    return [
        (n, make_sentence(rng, *rng.sample(INSULTS, n % 4 == 0)), int(n % 4 == 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_sentences(0, 800)
    edge_cases = [(None, "no id", 1), (-1, None, 0), (-2, "nitwit", None), *rows[:9]]
    labelled_df = with_conflicting_columns(
        create_df(spark, rows + edge_cases, LABELLED_TEXT_SCHEMA),
        "example",
        "word",
        "first",
    )
    return fit_toxicity(labelled_df, labelled_df, landmarks=200)


def predict_labels(spark, model, texts):
    docs_df = with_conflicting_columns(
        create_df(spark, enumerate(texts)), "score", "predicted"
    )
    rows = to_sorted_tuples(
        score_toxicity(docs_df, model), "doc_id", "score", "predicted"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in rows
    )
    return [predicted for *_, predicted in rows]


def test_kernel_matches_gap_weighted_subsequence_reference():
    def extract_features(word):
        padded, occurrences = f" {word} ", []
        for indices in (
            indices
            for length in LENGTHS
            for indices in combinations(range(len(padded)), length)
        ):
            skipped = indices[-1] - indices[0] + 1 - len(indices)
            occurrences.append(
                (
                    "".join(padded[i] for i in indices),
                    DECAY**skipped * (skipped <= MAX_SKIPPED),
                )
            )
        vector = Counter()
        norm = np.linalg.norm([weight for _, weight in occurrences])
        for subsequence, weight in occurrences:
            vector[subsequence] += weight / norm
        return vector

    words = ["nitwit", "nitxwit", "twit", "a", "banana", "blockhead"]
    vectors = [extract_features(word) for word in words]
    expected = [
        [sum(value * right[key] for key, value in left.items()) for right in vectors]
        for left in vectors
    ]
    np.testing.assert_allclose(compute_kernel(words, words), expected, atol=1e-5)


def test_classifies_held_out_sentences(spark, model):
    rows = make_labelled_sentences(1, 400)
    assert predict_labels(spark, model, [text for _, text, _ in rows]) == [
        toxic for *_, toxic in rows
    ]


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(2)
    with_separators = [
        sep.join(insult.upper()) for insult in INSULTS for sep in (" ", ".", "*", ". ")
    ]
    with_insertions = [
        insult[:i] + rng.choice("xzq") + insult[i:]
        for insult in INSULTS
        for i in range(1, len(insult))
    ]
    assert all(
        predict_labels(
            spark, model, [make_sentence(rng, insult) for insult in with_separators]
        )
    )
    assert (
        np.mean(
            predict_labels(
                spark, model, [make_sentence(rng, insult) for insult in with_insertions]
            )
        )
        >= 0.85
    )


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = "Malo renti saker. " * 300_000
    assert predict_labels(
        spark, model, [long_text + "nitwit", long_text, *EDGE_CASE_TEXTS * 2]
    ) == [1, 0] + [0] * 2 * len(EDGE_CASE_TEXTS)


def test_untrained_model_predicts_non_toxic(spark):
    empty_df = create_df(spark, [], LABELLED_TEXT_SCHEMA)
    untrained_model = fit_toxicity(empty_df, empty_df)
    assert predict_labels(spark, untrained_model, ["nitwit", None]) == [0, 0]
    assert predict_labels(spark, untrained_model, []) == []
