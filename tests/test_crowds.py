"""Tests that data skew affects neither distance join results nor the cost of joining non-skewed points."""

from tests.support.results import to_sorted_tuples
from tests.support.traffic import collect_row_metrics
from wayfold.operators.overlap import filter_by_shared_item
from wayfold.operators.proximity import join_within_radius


def test_skewed_owner_does_not_replicate_other_rows(spark):
    sparse_df = spark.range(3000).selectExpr(
        "id AS owner", "id / 50D AS lat", "id / 30D AS lon", "id AS slot"
    )
    skewed_df = spark.range(3000).selectExpr(
        "-1L AS owner", "0.001D AS lat", "0.001D AS lon", "1L AS slot"
    )
    points_df = sparse_df.union(skewed_df)
    metrics = collect_row_metrics(
        join_within_radius(
            points_df, points_df, 1, different="owner", slots_apart=(-1, 1)
        )
    )
    assert metrics["written"] == 2 * 3000
    assert metrics["shuffled"] < 5 * 6000


def test_shared_item_filter_handles_small_and_large_sets(any_session):
    item_sets = {
        1: [0],
        2: [0, 30],
        3: range(10, 31),
        4: range(40, 60),
        5: range(59, 70),
        6: [],
    }
    members_df = any_session.createDataFrame(
        [(owner, item) for owner in item_sets for item in item_sets[owner]]
    )
    pairs = [
        (left, right) for left in item_sets for right in item_sets if left < right
    ] * 2
    result_df = filter_by_shared_item(
        any_session.createDataFrame(pairs, "one LONG, other LONG"),
        "one",
        "other",
        members_df,
    )
    assert to_sorted_tuples(result_df) == sorted([(1, 2), (2, 3), (4, 5)] * 2)
