"""Test URL parsing, rule matching and the boosted-tree classifier's held-out accuracy. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.boosting import fit_trees
from wayfold.llm.queries import URL_RULES
from wayfold.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    SuffixStatistics,
    fit_url_model,
    classify_urls,
    lexical_features,
)

LABELLED_URL_SCHEMA = "url STRING, verdict STRING"
MATCHED_URLS = {
    "https://a.com/x?q=1": ("a.com", "/x", "com/", ALLOW),
    "http://m.EXAMPLE.com/en/1#top": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "://net/es/\nx://b.com/": ("net", "/es/\nx://b.com/", "net/es/", BLOCK),
}
UNMATCHED_URLS = {
    "http://a.com": ("a.com", ""),
    "http://a.com?next=/en/": ("a.com", ""),
    "http://É.Com:80/": ("É.com:80", "/"),
    "http://a.net/es": ("a.net", "/es"),
    "http://a.org/" + "long/" * 100_000: ("a.org", "/" + "long/" * 100_000),
    "a.com/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def make_labelled_urls(seed, count):
    rng = random.Random(seed)

    def make_word():
        return "".join(
            rng.choices(["ma", "lo", "ren", "ti", "sa", "ker"], k=rng.randint(1, 5))
        )

    for _ in range(count):
        host = f"www.{make_word()}.{rng.choice(['com', 'org'])}"
        path = f"/{make_word()}/{rng.randrange(999)}"
        query = ""
        variant = rng.randrange(8)
        if variant == 0:
            host = f"www.{make_word()}.top"
        elif variant == 1:
            host = f"{rng.getrandbits(48):x}.com"
        elif variant == 2:
            query = "?" + "&".join(f"{make_word()}=1" for _ in range(rng.randint(4, 7)))
        elif variant == 3:
            query = f"?{make_word()}={make_word()}"
        yield f"https://{host}{path}{query}", BLOCK if variant < 3 else ALLOW


@pytest.fixture(scope="module")
def model(spark):
    null_rows = [(None, BLOCK), ("http://a.com/", None), (None, None)]
    return fit_url_model(
        create_df(
            spark, [*make_labelled_urls(0, 2000), *null_rows], LABELLED_URL_SCHEMA
        ),
        max_examples=1000,
        trees=4,
    )


def test_classifies_held_out_urls(spark, model):
    held_out_df = create_df(
        spark, make_labelled_urls(1, 500), "url STRING, truth STRING"
    )
    assert (
        classify_urls(held_out_df, [], model).filter("verdict = truth").count() >= 490
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, zip(urls), "url STRING"),
        "host",
        "verdict",
        "features",
        "statistics",
        "page",
    )
    classified_df = classify_urls(pages_df, URL_RULES, model)
    assert not re.search(
        "Python|Arrow|hashpartitioning",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = classified_df.collect()
    assert Counter(row.url for row in rows) == Counter(urls)
    for row in rows:
        model_fallback = (None, BLOCK if row.block_score > 0.5 else ALLOW)
        assert (row.host, row.path, row.rule, row.verdict) == (
            MATCHED_URLS.get(row.url) or UNMATCHED_URLS[row.url] + model_fallback
        )
        assert row.features == row.statistics == row.page == row["odd.name"] == "extra"


def test_suffix_lookup_covers_all_suffixes_regardless_of_broadcast_limit(any_session):
    labelled_rows = [
        (f"http://h{host}.s{url_count}/", url_count % 2)
        for url_count in range(1, 21)
        for host in range(url_count)
    ]
    suffix_stats = SuffixStatistics.of(
        create_df(any_session, labelled_rows, "url STRING, label INT")
    )
    expected = [
        (None, None),
        ("http://x.new/", None),
        *((f"http://x.s{url_count}/", url_count) for url_count in range(1, 21)),
    ] * 2
    result_df = suffix_stats.look_up(create_df(any_session, expected, "url STRING"))
    assert Counter(
        to_sorted_tuples(result_df.select("url", "statistics.urls"))
    ) == Counter(expected)
    rarest_suffix_stats = result_df.filter("url = 'http://x.s1/'").first().statistics
    assert rarest_suffix_stats.block_rate == pytest.approx((1 + 10 * 100 / 210) / 11)


def test_extracts_lexical_features(spark):
    url = "http://a-1.b.org/x/22.html?p=%20&q#r&s"
    feature_cols = [
        column.alias(name) for name, column in lexical_features(lit(url)).items()
    ]
    row = spark.range(1).select(*feature_cols).first()
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.escapes,
    ) == (38, 3, 2, 2, 1)
    assert (row.suffix_length, row.extension_length, row.digit_percent) == (
        3,
        4,
        pytest.approx(500 / 38),
    )
    assert row.entropy / 20 == pytest.approx(
        sum(n / 38 * math.log2(38 / n) for n in Counter(url).values())
    )


def test_first_tree_uses_best_split_and_newton_step_leaf_values(spark):
    train_df = spark.range(100).selectExpr(
        "int(id) AS x", "int(id % 2) AS noise", "int(id >= 50) AS label"
    )
    (tree,) = fit_trees(train_df, ["noise", "x"], trees=1, learning_rate=1).trees
    assert tree.splits == {1: ("x", 49)}
    assert tree.values == pytest.approx({2: -25 / 13.5, 3: 25 / 13.5})


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    empty_df = create_df(spark, [], LABELLED_URL_SCHEMA)
    untrained_model = fit_url_model(empty_df)
    assert classify_urls(empty_df, URL_RULES, untrained_model).isEmpty()
    assert to_sorted_tuples(
        classify_urls(
            create_df(spark, [("x", None)], LABELLED_URL_SCHEMA), [], untrained_model
        ),
        "verdict",
    ) == [(ALLOW,)]
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "com")
