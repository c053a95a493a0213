"""URL filtering with allow/block rules, falling back to boosted trees over lexical features.

All logic uses built-in Spark expressions. Classification needs no shuffle unless the model has too many host suffixes
to broadcast. In that case, URLs without a common suffix are joined against the rare suffixes.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from wayfold.functions.planning import evaluate_once
from wayfold.limits import Limit
from wayfold.llm.boosting import MAX_FEATURE_VALUE, BoostedTrees, fit_trees
from wayfold.llm.frames import materialize_and_clean_shuffle
from wayfold.sources.workspace import drop_materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Pseudocount for smoothing each suffix's block rate toward the overall rate.
_SUFFIX_PRIOR = 10
_RARE_SUFFIX_SALT_BUCKETS = 32


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}: {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStatistics:
    """Labelled URL counts and block rates per host suffix, plus the overall block rate.

    `common` holds the most frequent suffixes in at most `Limit.BROADCAST_KEYS` fixed-width rows; `rare` holds the rest.
    """

    common: DataFrame
    rare: DataFrame | None
    block_rate: float

    @classmethod
    def of(cls, urls: DataFrame) -> SuffixStatistics:
        """Compute statistics over all rows of a materialized `url, label` DataFrame."""
        block_rate = urls.selectExpr("coalesce(avg(label), 0.5D)").first()[0]
        smoothed_rate = (F.sum("label") + _SUFFIX_PRIOR * block_rate) / (
            count("*") + _SUFFIX_PRIOR
        )
        by_suffix = urls.groupBy(_suffix_key().alias("suffix"))
        aggregated = by_suffix.agg(
            count("*").alias("urls"), smoothed_rate.alias("block_rate")
        )
        stats = materialize_and_clean_shuffle(
            aggregated.select(struct("*").alias("statistics"))
        )
        broadcast_limit = Limit.BROADCAST_KEYS.of(urls)
        if stats.count() <= broadcast_limit:
            return cls(stats, None, block_rate)
        common = materialize_and_clean_shuffle(
            stats.orderBy(desc("statistics.urls"), "statistics.suffix").limit(
                broadcast_limit
            )
        )
        return cls(
            common, materialize_and_clean_shuffle(stats.subtract(common)), block_rate
        )

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Add the `statistics` for each `url`'s suffix, or null if the suffix was not seen in training."""
        suffix_matches = _suffix_key() == col("statistics.suffix")
        if self.rare is None:
            return urls.join(broadcast(self.common), suffix_matches, "left")
        # An unseen suffix may be a hot key, so salt the join and replicate the rare suffixes across salt buckets.
        unmatched_urls = urls.join(broadcast(self.common), suffix_matches, "left_anti")
        salted_stats = self.rare.withColumn(
            "lane", expr(f"explode(sequence(0, {_RARE_SUFFIX_SALT_BUCKETS - 1}))")
        )
        salt_matches = pmod(F.hash("url"), _RARE_SUFFIX_SALT_BUCKETS) == col("lane")
        with_rare_stats = unmatched_urls.join(
            salted_stats, suffix_matches & salt_matches, "left"
        ).drop("lane")
        return urls.join(broadcast(self.common), suffix_matches).unionByName(
            with_rare_stats
        )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the suffix statistics used to compute some of their features."""

    trees: BoostedTrees
    suffixes: SuffixStatistics


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, plus the longest matching `rule` and its `verdict` (null if none matches).

    The host follows the first `://`, with ASCII letters lowercased. Host and path are empty if the URL is null or has
    no `://`. Block rules win ties in length. Rules are inlined in the query plan, which scales to a few hundred.
    """
    host = _extract_host(col("url"))
    path = _extract_url_part(col("url"), _HOST_AND_PATH_PATTERN, 2)
    matched_rule = when(lit(False), expr("named_struct('rule', '', 'verdict', '')"))
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns(
        {"rule": matched_rule["rule"], "verdict": matched_rule["verdict"]}
    )


def fit_url_model(
    labelled: DataFrame, max_examples: int = 500_000, trees: int = 12, depth: int = 3
) -> UrlModel:
    """Train on the distinct `url, verdict` pairs that have an allow or block verdict.

    Suffix statistics use all pairs, and the trees are fitted on a deterministic sample of about `max_examples`.
    """
    valid_rows = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    urls = materialize_and_clean_shuffle(
        valid_rows.select(
            "url", (col("verdict") == BLOCK).cast("int").alias("label")
        ).distinct()
    )
    suffix_stats = SuffixStatistics.of(urls)
    sample = urls.filter(pmod(xxhash64("url"), max(urls.count(), 1)) < max_examples)
    examples = materialize_and_clean_shuffle(
        _with_features(sample, suffix_stats).select("label", "features")
    )
    feature_columns = [
        f"features.{name}" for name in examples.schema["features"].dataType.names
    ]
    model = UrlModel(fit_trees(examples, feature_columns, trees, depth), suffix_stats)
    drop_materialized(urls, examples)
    return model


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run `apply_rules` and add the model's `block_score`. URLs that match no rule are blocked above `threshold`.

    A null URL is treated as an empty string. Returns one row per input row. Other columns are preserved unless they
    share a name with an output column.
    """
    rule_results = apply_rules(pages, rules).drop("block_score")
    packed = rule_results.select("url", struct("*").alias("page"))
    featurized = _with_features(packed, model.suffixes)
    scored = featurized.select("page.*", model.trees.probability().alias("block_score"))
    predicted_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's lexical features by name. Ratios are percentages, and entropy is in units of 1/20 bit."""
    url = coalesce(url, lit(""))
    host, path, query = (
        _extract_host(url),
        _extract_url_part(url, _HOST_AND_PATH_PATTERN, 2),
        _extract_url_part(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def digit_percent(text: Column) -> Column:
        return 100 * regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "digit_percent": digit_percent(url),
        "host_digit_percent": digit_percent(host),
        "host_hyphens": regexp_count(host, lit("-")),
        "entropy": 20 * _entropy(url),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "escapes": regexp_count(url, lit("%[0-9A-Fa-f]{2}")),
        "suffix_length": length(_extract_suffix(url)),
        "extension_length": length(_extract_url_part(path, r"\.([^./]+)\z", 1)),
    }


def _with_features(urls: DataFrame, suffix_stats: SuffixStatistics) -> DataFrame:
    """Add a `features` struct of integers, capped to the range the trees support."""
    features = {
        **lexical_features(col("url")),
        "suffix_block_percent": 100
        * coalesce("statistics.block_rate", lit(suffix_stats.block_rate)),
        "suffix_popularity": 4 * log2(1 + coalesce("statistics.urls", lit(0))),
    }
    binned_features = [
        least(value, lit(MAX_FEATURE_VALUE)).cast("int").alias(name)
        for name, value in features.items()
    ]
    return suffix_stats.look_up(urls).withColumn(
        "features", evaluate_once(struct(*binned_features))
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _extract_url_part(url: Column, pattern: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, group)


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _suffix_key() -> Column:
    """Hash the suffix into a fixed-width join key, since a raw suffix can be as long as the URL."""
    return xxhash64(_extract_suffix(col("url")))


def _extract_suffix(url: Column) -> Column:
    """Return the last label of the host, without the port."""
    return substring_index(substring_index(_extract_host(url), ".", -1), ":", 1)
