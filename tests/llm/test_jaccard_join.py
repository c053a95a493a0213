"""Tests for the Jaccard similarity join against a brute-force comparison of all shingle set pairs."""

import random
import string
from itertools import combinations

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
from wayfold.llm import jaccard_join
from wayfold.llm.jaccard_join import find_similarity_components
from wayfold.llm.packing import Buckets

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(rows, width=5, percent=75):
    shingles = {}
    for doc_id, text in rows:
        words = words_of((text or "").translate(ASCII_LOWERCASE_MAP))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= percent * len(shingles[left] | shingles[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    )


def make_corpus(seed):
    rng = random.Random(seed)
    bases = [random_words(rng, length) for length in (12, 40, 90, 200)]
    template = random_words(rng, 60)
    chain = random_words(rng, 200)
    texts = [
        *(
            apply_random_edits(rng, base, rng.randrange(len(base) // 20 + 2))
            for base in bases
            for _ in range(30)
        ),
        *(template + random_words(rng, rng.randrange(5, 25)) for _ in range(30)),
        *(chain[start : start + 60] for start in range(0, 140, 7)),
        *(random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)),
        *(random_words(rng, 50) for _ in range(20)),
        *("a b c d e f g h".split()[:length] for length in (6, 7, 8)),
    ]
    return numbered(
        rng,
        [rng.choice([str.upper, str])(" ".join(words)) for words in texts]
        + EDGE_CASE_TEXTS,
    )


def test_components_match_brute_force(spark):
    rows = make_corpus(0)
    docs = with_conflicting_columns(
        create_df(spark, [*rows, *rows[::9], (None, rows[0][1])]),
        "size",
        "tokens",
        "component_id",
    )
    assert to_sorted_tuples(find_similarity_components(docs)) == [
        row[:3] for row in brute_force_components(rows)
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_finds_all_links_with_fine_grained_partitioning(cramped, width, percent):
    rows = make_corpus(width)
    partition_options = {"slice_sets": 8, "buckets": Buckets(3, shuffles=2)}
    result = find_similarity_components(
        create_df(cramped, rows), width, percent, count_links=True, **partition_options
    )
    assert to_sorted_tuples(result) == brute_force_components(rows, width, percent)


@pytest.mark.parametrize("count_links", [False, True])
def test_large_cluster_and_long_texts_skip_tiled_comparison(
    spark, monkeypatch, count_links
):
    rng = random.Random(0)
    base = random_words(rng, 150)
    long_base = random_words(rng, 200_000)
    texts = [
        base,
        *(apply_random_edits(rng, base, 1) for _ in range(2999)),
        long_base,
        apply_random_edits(rng, long_base, 50),
    ]
    captured_pairs = []
    find_pairs = jaccard_join._camp_pairs

    def capture_pairs(*args):
        captured_pairs.append(find_pairs(*args))
        return captured_pairs[-1]

    monkeypatch.setattr(jaccard_join, "_camp_pairs", capture_pairs)
    result = find_similarity_components(
        create_df(spark, enumerate(map(" ".join, texts))), count_links=count_links
    )
    assert to_sorted_tuples(result.groupBy("component_id").count()) == [
        (0, 3000),
        (3000, 2),
    ]
    if count_links:
        assert set(to_sorted_tuples(result, "component_id", "n_links")) == {
            (0, 2999),
            (3000, 1),
        }
    assert captured_pairs[0].isEmpty()


def test_empty_input_returns_empty_result(spark):
    assert find_similarity_components(create_df(spark, [])).isEmpty()
