"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

A sentence or document is toxic because of a few of its words, but its label doesn't identify them. Training therefore
uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002). All words in clean texts are negative. Each
toxic text splits one vote among its words that are much more frequent in toxic texts than in clean ones, and words
with enough votes become the positive instances (*witnesses*). An initial SVM is used to mine hard negatives from the
clean words, and the final SVM uses the positives and hard negatives as its landmarks.

A text's score is a logistic function of its two highest word margins, regardless of position. Case, punctuation and
digits within a word are ignored, and a word spelled out letter by letter is treated as a single word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, length, xxhash64

from wayfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from wayfold.llm.frames import materialize_and_clean_shuffle, with_computed_columns
from wayfold.llm.subsequence_svm import SubsequenceSVM
from wayfold.llm.words import Letters, Words
from wayfold.operators.skew import repartition_by_keys
from wayfold.sources.workspace import drop_materialized

THRESHOLD = 0.7

# Minimum toxic-to-clean frequency ratio for a word to receive votes, and minimum mean vote share to become a positive.
_MIN_ENRICHMENT = 20
_MIN_SHARE = 0.03
_COST = 10.0
_VARIANT_COST = 0.1
_CLEAN_WORDS_PER_LANDMARK = 4
_MAX_EXAMPLE_LETTERS = 40
# A letter that almost never occurs in real text, so only subsequences that skip it can match.
_INSERTED = "ǂ"
_TOP_MARGIN_COUNT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and its logistic calibration coefficients: one per top margin, followed by the intercept."""

    machine: SubsequenceSVM
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 3000,
    landmarks: int = 640,
) -> ToxicityModel:
    """Train on the sentences or documents whose `doc_id` has a `toxic` label of 0 or 1; other labels are ignored.

    Training uses a deterministic, deduplicated sample of at most `texts_per_class` full texts per class. Words are
    counted in Spark, and fewer than ten words per landmark are collected to the driver to fit the SVM. If there are no
    toxic examples, every text gets a low score.
    """
    sample = materialize_and_clean_shuffle(
        _sample_per_class(docs, labels, texts_per_class)
    )
    tokenized = with_computed_columns(
        sample, "words ARRAY<STRING>", _extract_normalized_words
    )
    example_words = materialize_and_clean_shuffle(
        tokenized.selectExpr(
            "example", "toxic", "explode(array_distinct(words)) AS word"
        )
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    word_stats = materialize_and_clean_shuffle(
        example_words.filter(length("word").between(1, _MAX_EXAMPLE_LETTERS))
        .groupBy("word")
        .agg(expr("sum(toxic) AS in_toxic"), expr("sum(1 - toxic) AS in_clean"))
        .withColumn(
            "suspect",
            expr(
                f"in_toxic * {class_counts.get(0, 1)} > in_clean * {_MIN_ENRICHMENT * class_counts.get(1, 1)}"
            ),
        )
    )
    votes = (
        _find_toxic_indicator_words(example_words, word_stats)
        .orderBy(desc("votes"), "word")
        .limit(landmarks // 2)
        .collect()
    )
    svm = _fit_svm(dict(votes), word_stats.filter("NOT suspect"), landmarks)

    margins = with_computed_columns(
        sample,
        "first FLOAT, second FLOAT",
        lambda texts: _compute_top_margins(svm, texts).T,
    )
    calibration_data = np.array(
        sorted(margins.select("first", "second", "toxic").collect())
    ).reshape(-1, _TOP_MARGIN_COUNT + 1)
    drop_materialized(sample, example_words, word_stats)
    return ToxicityModel(
        svm, _calibrate(calibration_data[:, :-1], calibration_data[:, -1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] for each full `text`, and `predicted`, which is 1 if `score >= threshold`.

    Null and empty texts score the same as texts with no suspicious words. Returns one row per input row, without a
    shuffle. Other columns are preserved unless they share a name with an output column.
    """
    return with_computed_columns(
        docs, "score DOUBLE, predicted INT", partial(_score_texts, model, threshold)
    )


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, texts_per_class: int
) -> DataFrame:
    """Return `toxic, text, example` for the ids with the lowest hashes in each class."""
    matched_labels = labels.selectExpr("doc_id", "CAST(toxic AS INT) AS toxic").join(
        docs, "doc_id", "left_semi"
    )
    toxic, clean = (
        matched_labels.filter(f"toxic = {label}").orderBy(xxhash64("doc_id"))
        for label in (1, 0)
    )
    sampled_labels = materialize_and_clean_shuffle(
        toxic.limit(texts_per_class).union(clean.limit(texts_per_class))
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return repartition_by_keys(
        texts.selectExpr("toxic", "text", "xxhash64(toxic, text) AS example"), "example"
    ).distinct()


def _find_toxic_indicator_words(
    example_words: DataFrame, word_stats: DataFrame
) -> DataFrame:
    """Return `word, votes` for the words with enough votes to be positive instances.

    When many words are specific to one heavily duplicated text, each gets too small a vote share to qualify.
    """
    word_votes = example_words.filter("toxic = 1").join(
        word_stats.filter("suspect"), "word"
    )
    word_votes = word_votes.selectExpr(
        "*",
        "pow(in_toxic, 2) / sum(pow(in_toxic, 2)) OVER (PARTITION BY example) AS share",
    )
    vote_totals = word_votes.groupBy("word", "in_toxic").agg(
        expr("double(sum(CAST(share AS DECIMAL(8, 7)))) AS votes")
    )
    return vote_totals.filter(f"votes >= {_MIN_SHARE} * (in_toxic + 2)").select(
        "word", "votes"
    )


def _fit_svm(
    votes: dict[str, float], clean_words: DataFrame, landmarks: int
) -> SubsequenceSVM:
    """Fit on random negatives, then refit with hard negatives added. Positives are augmented by letter insertion."""
    costs = {word: _COST * vote for word, vote in votes.items()}
    for word, vote in votes.items():
        for position in {len(word) * quarter // 4 for quarter in (1, 2, 3)} - {0}:
            costs[word[:position] + _INSERTED + word[position:]] = (
                _COST * _VARIANT_COST * vote
            )

    def fit_with_negatives(negatives: DataFrame) -> SubsequenceSVM:
        negative_rows = (
            negatives.limit(_CLEAN_WORDS_PER_LANDMARK * landmarks)
            .select("word", "in_clean")
            .collect()
        )
        costs.update(
            (word, -_COST * doc_frequency**0.5) for word, doc_frequency in negative_rows
        )
        negative_landmarks = [word for word, _ in negative_rows[: landmarks // 2]]
        positive_landmarks = [word for word, cost in costs.items() if cost > 0][
            : landmarks - len(negative_landmarks)
        ]
        return SubsequenceSVM.fit(
            list(costs),
            np.array(list(costs.values())),
            positive_landmarks + negative_landmarks,
        )

    initial_svm = fit_with_negatives(clean_words.orderBy(xxhash64("word")))
    scored_words = with_computed_columns(
        clean_words,
        "margin FLOAT",
        lambda words: [initial_svm.margins(words)],
        ["word"],
    )
    return fit_with_negatives(scored_words.orderBy(desc("margin"), "word"))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularized toward a prior that uses only the highest margin."""
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0, 0.0])
    # This is an upper bound on the Hessian, so every step improves the fit (Böhning and Lindsay, 1988).
    hessian_bound = features.T @ features / 4 + np.eye(len(prior))
    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-5:
        step = np.linalg.solve(
            hessian_bound,
            features.T @ (labels - _sigmoid(features @ weights)) + prior - weights,
        )
        weights = weights + step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _score_texts(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    weighted_margins = (
        _compute_top_margins(model.machine, texts) * model.calibration[:-1]
    )
    scores = _sigmoid(weighted_margins.sum(axis=1) + model.calibration[-1])
    return scores, (scores >= threshold).astype(np.int32)


def _compute_top_margins(svm: SubsequenceSVM, texts: pa.Array) -> np.ndarray:
    """Return the highest word margins for each text, clipped to [-1, 1]."""
    words = _tokenize(texts)
    margins = svm.margins(words.distinct)[words.codes]
    positions = np.flatnonzero(margins > -1)
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    margins = margins[positions][np.lexsort((-margins[positions], text_indices))]
    ranks = concat_ranges(0, np.diff(run_offsets(text_indices)))
    top_margins = np.full((len(texts), _TOP_MARGIN_COUNT), -1, np.float32)
    top_mask = ranks < _TOP_MARGIN_COUNT
    top_margins[text_indices[top_mask], ranks[top_mask]] = margins[top_mask].clip(max=1)
    return top_margins


def _extract_normalized_words(texts: pa.Array) -> list[pa.ListArray]:
    words = _tokenize(texts)
    return [
        to_list_array(
            Letters.of(words.distinct).spellings().take(words.codes), words.counts
        )
    ]


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into words. In a run of three or more single characters, replace the first with the joined run."""
    words = Words.of(texts)
    single_char_positions = np.flatnonzero(
        (pc.utf8_length(pc.ascii_trim(words.distinct, ".,;:!?")).to_numpy() == 1)[
            words.codes
        ]
    )
    lengths = np.diff(
        run_offsets(
            single_char_positions - np.arange(len(single_char_positions)),
            np.searchsorted(words.offsets, single_char_positions, "right"),
        )
    )
    starts = single_char_positions[lengths_to_offsets(lengths)[:-1]][lengths >= 3]
    lengths = lengths[lengths >= 3]
    joined_runs = pc.binary_join(
        to_list_array(
            words.distinct.take(words.codes[concat_ranges(starts, lengths)]), lengths
        ),
        "",
    )
    codes = words.codes.copy()
    codes[starts] = len(words.distinct) + np.arange(len(starts))
    return Words(pa.concat_arrays([words.distinct, joined_runs]), codes, words.offsets)
