"""Exact set overlap and similarity joins that avoid enumerating all owner pairs of a frequent item.

Sets are represented as distinct (owner, item) rows, such as users and their channels, channels and their users,
or users and their contacts. Sets stay in this long format throughout, so they can be of any size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, expr

from wayfold.limits import Limit
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import salted_join
from wayfold.operators.totals import sum_by_key
from wayfold.sources.workspace import materialize


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_size: int = 1,
    weight: str = "1",
) -> DataFrame:
    """Find all pairs of owners with at least `min_size` items each that meet `min_shared` and `min_jaccard`.

    Returns `one < other`, `shared`, `jaccard` and `weight`. The `weight` argument is a SQL expression over
    `holders` (the item's number of owners) and is summed across the shared items.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If an owner needs n shared items, their n - 1 most
    frequent items (the suffix) can be excluded from the self-join, since every match must also share a rarer item.
    Suffix items are then looked up only for the candidate pairs that can still qualify.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    min_shared = max(
        min_shared, math.ceil(2 * min_size * min_jaccard / (1 + min_jaccard))
    )
    required_overlap = (
        f"greatest({min_shared}, ceil(size * {numerator} / {denominator}))"
    )
    items = materialize(
        _with_frequency_cutoff(memberships, required_overlap).filter(
            f"size >= {min_size}"
        )
    )

    def build_threshold_filter(overlap: str) -> str:
        return f"{overlap} >= {min_shared} AND {numerator + denominator} * ({overlap}) >= {numerator} * (a_size + b_size)"

    owner_columns = ("owner", "size", "cut", "aside")
    a_columns, b_columns = (
        [f"{side}_{name}" for name in owner_columns] for side in "ab"
    )
    prefix_items = items.filter("holders < cut AND holders > 1").select(
        "item", "holders", *owner_columns
    )
    # The join misses only the suffix items of the owner with the lower frequency cutoff.
    candidates = materialize(
        salted_join(
            prefix_items.toDF("item", "holders", *a_columns),
            prefix_items.toDF("item", "holders", *b_columns),
            ["item", "holders"],
        )
        .filter(
            f"a_owner < b_owner AND {build_threshold_filter('least(a_size, b_size)')}"
        )
        .groupBy(*a_columns, *b_columns)
        .agg(expr("count(*) AS shared"), expr(f"sum({weight}) AS weight"))
        .filter(build_threshold_filter("shared + if(a_cut <= b_cut, a_aside, b_aside)"))
    )
    pair_columns = ["a_owner", "b_owner", "a_size", "b_size"]
    suffix_matches = (
        candidates.selectExpr(
            *pair_columns,
            "if(a_cut <= b_cut, a_owner, b_owner) AS owner",
            "if(a_cut <= b_cut, b_owner, a_owner) AS partner",
        )
        .join(
            items.filter("holders >= cut").select("owner", "item", "holders"), "owner"
        )
        .join(
            items.selectExpr("owner AS partner", "item"),
            ["partner", "item"],
            "left_semi",
        )
        .selectExpr(*pair_columns, "1 AS shared", f"{weight} AS weight")
    )
    return (
        sum_by_key(
            [candidates.select(*pair_columns, "shared", "weight"), suffix_matches],
            pair_columns,
        )
        .filter(build_threshold_filter("shared"))
        .selectExpr(
            "a_owner AS one",
            "b_owner AS other",
            "shared",
            "shared / (a_size + b_size - shared) AS jaccard",
            "weight",
        )
    )


def _with_item_frequency(memberships: DataFrame) -> DataFrame:
    memberships = materialize(memberships.toDF("owner", "item"))
    return memberships.join(
        materialize(memberships.groupBy("item").agg(expr("count(*) AS holders"))),
        "item",
    )


def _with_frequency_cutoff(memberships: DataFrame, required_overlap: str) -> DataFrame:
    """Add item frequency (`holders`) and each owner's `size`, `cut` and `aside`. Items with `holders >= cut` form the
    suffix, whose length `aside` is less than `required_overlap`. Only a per-owner frequency histogram is sorted.
    """
    items = _with_item_frequency(memberships)
    cutoffs = (
        items.groupBy("owner", "holders")
        .count()
        .selectExpr(
            "owner",
            "holders",
            "sum(count) OVER (PARTITION BY owner) AS size",
            "sum(count) OVER (PARTITION BY owner ORDER BY holders DESC) AS as_popular",
        )
        .selectExpr("*", f"as_popular < {required_overlap} AS spare")
        .groupBy("owner", "size")
        .agg(
            expr("max(holders) FILTER (WHERE NOT spare) + 1 AS cut"),
            expr("max(if(spare, as_popular, 0)) AS aside"),
        )
        .filter("cut IS NOT NULL")
    )
    return items.join(materialize(cutoffs), "owner")


def filter_by_shared_item(
    df: DataFrame, left_key: str, right_key: str, memberships: DataFrame
) -> DataFrame:
    """Keep rows whose `left_key` and `right_key` owners share an item. `df` is read once, with no join fan-out.

    Sets within `Limit.LISTED_ITEMS` are compared as arrays. Pairs with a larger set fall back to an item-level join.
    """
    memberships = memberships.toDF("owner", "item")
    max_array_size = Limit.LISTED_ITEMS.of(df)
    capped_items = top_n_per_group(
        memberships, ["owner"], ["item"], max_array_size + 1
    ).groupBy("owner")
    item_arrays = materialize(
        capped_items.agg(
            expr(f"if(count(*) <= {max_array_size}, collect_list(item), NULL) AS items")
        )
    )
    with_items = df.join(item_arrays.toDF(left_key, "one_items"), left_key).join(
        item_arrays.toDF(right_key, "other_items"), right_key
    )
    flagged = with_items.select(
        *df.columns, arrays_overlap("one_items", "other_items").alias("sharing")
    )
    candidates = materialize(flagged.filter("sharing IS NOT FALSE"))
    matched, unresolved = (
        candidates.filter(condition).drop("sharing")
        for condition in ("sharing", "sharing IS NULL")
    )
    if unresolved.isEmpty():
        return matched
    verified_pairs = with_shared_count(
        unresolved.select(left_key, right_key).distinct(), memberships, "shared"
    ).filter("shared > 0")
    return matched.unionByName(
        unresolved.join(verified_pairs, [left_key, right_key], "left_semi")
    )


def with_shared_count(
    pairs: DataFrame, memberships: DataFrame, output_column: str
) -> DataFrame:
    """Add the number of items shared by each owner pair. The first two columns must hold distinct pairs.

    Only the smaller set is expanded, so the cost per pair is bounded by its size however large the other set is.
    """
    left_key, right_key = pairs.columns[:2]
    pairs = materialize(pairs)
    memberships = materialize(memberships.toDF("owner", "item"))
    sizes = materialize(memberships.groupBy("owner").count())
    shared_counts = (
        pairs.select(left_key, right_key)
        .join(sizes.toDF(left_key, "one_size"), left_key)
        .join(sizes.toDF(right_key, "other_size"), right_key)
        .selectExpr(
            left_key,
            right_key,
            f"if(one_size <= other_size, {left_key}, {right_key}) AS owner",
            f"if(one_size <= other_size, {right_key}, {left_key}) AS partner",
        )
        .join(memberships, "owner")
        .join(memberships.toDF("partner", "item"), ["partner", "item"], "left_semi")
        .groupBy(left_key, right_key)
        .agg(expr(f"count(*) AS {output_column}"))
    )
    return pairs.join(shared_counts, [left_key, right_key], "left").fillna(
        0, [output_column]
    )


def count_partners(memberships: DataFrame) -> DataFrame:
    """Return `owner, size, partners`, where `partners` is the exact number of other owners sharing an item.

    Each pair is counted only at its most frequent shared item. For each item, owners with the same set of more
    frequent items form an equivalence class, so classes are compared instead of owners: the most frequent item has
    one class, the next at most two, and so on. The few owners with too many items to collect into one row fall back
    to a direct join on item.
    """
    items = _with_item_frequency(memberships)
    max_array_size = Limit.LISTED_ITEMS.of(memberships)
    sizes = materialize(items.groupBy("owner").agg(expr("count(*) AS size")))
    items = materialize(items.filter("holders > 1").join(sizes, "owner"))
    return sum_by_key(
        [
            sizes,
            _count_partners_by_class(items, max_array_size),
            _count_large_set_partners(items, max_array_size),
        ],
        ["owner"],
    )


def _count_partners_by_class(items: DataFrame, max_array_size: int) -> DataFrame:
    ranked = materialize(
        items.filter(f"size <= {max_array_size}")
        .groupBy("owner")
        .agg(
            expr("sort_array(collect_list(struct(holders, item)), false).item AS items")
        )
        .selectExpr("owner", "items", "posexplode(items) AS (place, item)")
        .selectExpr("owner", "item", "slice(items, 1, place) AS above")
    )
    classes = materialize(ranked.groupBy("item", "above").count())
    class_partner_counts = (
        salted_join(
            classes.toDF("item", "their_above", "count"),
            classes.select("item", "above"),
            ["item"],
        )
        .filter("NOT arrays_overlap(above, their_above)")
        .groupBy("item", "above")
        .agg(expr("sum(count) AS met"))
    )
    # Subtract the self-match counted at each owner's most frequent item.
    return ranked.join(materialize(class_partner_counts), ["item", "above"]).selectExpr(
        "owner", "met - if(size(above) = 0, 1, 0) AS partners"
    )


def _count_large_set_partners(items: DataFrame, max_array_size: int) -> DataFrame:
    large_sets = items.filter(f"size > {max_array_size}").select("owner", "item")
    partner_items = items.selectExpr(
        "owner AS partner", "item", f"size <= {max_array_size} AS listed"
    )
    pairs = (
        salted_join(partner_items, large_sets, ["item"])
        .filter("owner != partner")
        .drop("item")
        .distinct()
    )
    return pairs.selectExpr(
        "explode(if(listed, array(owner, partner), array(owner))) AS owner",
        "1 AS partners",
    )
