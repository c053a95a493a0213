"""Tests for substring deduplication against a brute-force reference that stores every sliding window."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    numbered,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.results import to_sorted_tuples
from tests.support.traffic import collect_row_metrics, without_broadcasts
from wayfold.llm.packing import Buckets
from wayfold.llm.substring_dedup import (
    find_nonbranching_paths,
    remove_spans,
    find_repeated_spans,
)


def brute_force_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, cleaned_text, len(words), len(removed_positions)))
    return results


def make_corpus(seed):
    rng = random.Random(seed)
    base = random_words(rng, 300)
    passage = random_words(rng, 60)
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(6)) for _ in range(20)),
        *(
            random_words(rng, rng.randrange(30))
            + passage[rng.randrange(45) :]
            + random_words(rng, 9)
            for _ in range(40)
        ),
        *(random_words(rng, 200, vocabulary=2) for _ in range(8)),
        *(passage[:length] for length in (19, 20, 21)),
        *(["tick", "tock"] * repeats for repeats in (9, 10, 11, 50)),
        ["same"] * 45,
        random_words(rng, 25) * 3,
    ]
    return numbered(
        rng,
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
        + EDGE_CASE_TEXTS,
    )


def cut(docs, **options):
    return to_sorted_tuples(
        remove_spans(docs, find_repeated_spans(docs, **options)),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )


@pytest.mark.parametrize(
    "options",
    [
        {"width": 20},
        {"width": 4, "buckets": Buckets(3, shuffles=2)},
        {"width": 20, "fingerprint_bits": 14, "buckets": Buckets(3, shuffles=2)},
        {"width": 5, "fingerprint_bits": 3},
    ],
    ids=["default", "two shuffles", "some collisions", "mostly collisions"],
)
def test_matches_brute_force(spark, options):
    rows = make_corpus(options["width"])
    docs = with_conflicting_columns(
        create_df(spark, [*rows, *rows[:30], (None, rows[0][1])]),
        "start",
        "cuts",
        "n_words",
        "words",
    )
    null_id_words = words_of(rows[0][1])
    expected = brute_force_dedup(rows, options["width"])
    expected_duplicates = [
        result for result in expected if result[0] in dict(rows[:30])
    ]
    assert cut(docs, **options) == [
        (None, " ".join(null_id_words), len(null_id_words), 0),
        *sorted(expected + expected_duplicates),
    ]


def test_repeated_suffix_of_long_text_yields_single_span(spark):
    words = [f"w{i}" for i in range(700_000)]
    docs = create_df(spark, [(1, " ".join(words)), (2, "new " + " ".join(words[-60:]))])
    assert to_sorted_tuples(find_repeated_spans(docs)) == [(2, 2, 60, 1, 699_941)]


def test_paths_split_at_traversal_entry_and_exit_points(spark):
    rows = [(2, 10 + edge, 1, edge) for edge in range(1, 8)] + [
        (3, edge, 1, edge) for edge in (3, 4, 9)
    ]
    traversals = create_df(
        spark, rows, "doc_id BIGINT, start INT, source_id BIGINT, source_start INT"
    )
    assert to_sorted_tuples(find_nonbranching_paths(traversals)) == [
        (1, 1, 2),
        (1, 3, 2),
        (1, 5, 3),
        (1, 9, 1),
    ]


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert cut(create_df(spark, [])) == []
    assert cut(create_df(spark, [(1, None), (2, "too  short")])) == [
        (1, "", 0, 0),
        (2, "too short", 2, 0),
    ]


def test_texts_without_a_span_are_not_shuffled(spark):
    session = without_broadcasts(spark)
    docs = session.range(500).selectExpr("id AS doc_id", "'one two three' AS text")
    cleaned = remove_spans(
        docs, create_df(session, [(7, 2, 2)], "doc_id INT, start INT, length INT")
    )
    assert to_sorted_tuples(cleaned.filter("n_removed > 0"), "doc_id", "text") == [
        (7, "one")
    ]
    metrics = collect_row_metrics(cleaned)
    assert metrics["written"] == 500 and metrics["shuffled"] < 50
