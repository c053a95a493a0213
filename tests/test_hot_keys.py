"""Tests that window operations, joins and ranking split hot keys across tasks without changing the results."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support.results import assert_same_rows, to_sorted_tuples
from wayfold.limits import Limit
from wayfold.operators.narrowing import prefilter_by_keys, filter_by_keys
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.ranking import with_global_index
from wayfold.operators.skew import (
    KeySalter,
    find_hot_keys,
    salted_join,
    two_sided_salted_join,
)
from wayfold.operators.timeline import apply_over_timelines


@pytest.fixture(scope="module")
def histories():
    """Return the ordered labels for each key. Hot keys have runs both much longer and much shorter than a slice."""
    rng = random.Random(1)
    return {
        0: ["a"] * 300 + ["b"] * 10,
        1: rng.choices("abc", k=400),
        2: ["a"],
        3: list("abbca"),
    }


def create_histories_df(session, histories):
    rows = [
        {"key": key, "time": time or None, "label": label}
        for key, labels in histories.items()
        for time, label in enumerate(labels)
    ]
    return session.createDataFrame(
        pa.Table.from_pylist(random.Random(2).sample(rows, len(rows)))
    )


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_runs_are_numbered_across_slices(any_session, histories):
    numbered_df = apply_over_timelines(
        create_histories_df(any_session, histories),
        ["key"],
        ["time"],
        lambda df, timeline: timeline.with_run_number(df, "label"),
    )
    runs = [enumerate(itertools.groupby(labels)) for labels in histories.values()]
    expected = [
        run_no for key_runs in runs for run_no, (_, run) in key_runs for _ in run
    ]
    assert [
        run_no for *_, run_no in to_sorted_tuples(numbered_df, "key", "time", "run_no")
    ] == expected


def test_previous_value_is_forward_filled_across_all_null_slices(
    any_session, histories
):
    def forward_fill(df, timeline):
        return timeline.with_previous(df, "if(time IN (2, 305), time, NULL)")

    actual = to_sorted_tuples(
        apply_over_timelines(
            create_histories_df(any_session, histories), ["key"], ["time"], forward_fill
        ),
        "time",
        "previous",
    )
    assert len(actual) == sum(map(len, histories.values()))
    for time, previous in actual:
        assert previous == max(
            (value for value in (2, 305) if value < (time or 0)), default=None
        )


def test_finds_hot_keys_above_row_limit(spark, cramped, histories):
    assert (
        find_hot_keys(create_histories_df(spark, histories), ["key"], Limit.WINDOW_ROWS)
        is None
    )
    assert to_sorted_tuples(
        find_hot_keys(
            create_histories_df(cramped, histories), ["key"], Limit.WINDOW_ROWS
        )
    ) == [(0, 310), (1, 400)]


def test_finds_all_hot_keys_when_too_many_to_broadcast(cramped):
    assert (
        find_hot_keys(
            cramped.range(500).selectExpr("id % 50 AS key"), ["key"], Limit.LOOKUP_ROWS
        ).count()
        == 50
    )


def test_hot_key_row_count_estimates_are_within_tolerance(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 15 = 1 THEN -2 ELSE id END AS key"
    )
    assert to_sorted_tuples(find_hot_keys(df, ["key"], Limit.WINDOW_ROWS)) == [
        (-1, pytest.approx(1_000_000, rel=0.2))
    ]


def test_salted_joins_match_plain_joins(any_session, histories):
    df = create_histories_df(any_session, histories)
    lookup_df = any_session.range(12).selectExpr("id % 4 + 1 AS key", "id AS partner")
    assert_same_rows(
        KeySalter(df, ["key"]).look_up(df, lookup_df, "left"),
        df.join(lookup_df, "key", "left"),
    )
    assert_same_rows(salted_join(df, lookup_df, ["key"]), lookup_df.join(df, "key"))


@pytest.mark.parametrize("sizes", [(600, 2), (2, 600), (90, 90)])
def test_two_sided_salted_join_balances_partitions_when_either_side_is_skewed(
    cramped, sizes
):
    left_df, right_df = (
        cramped.createDataFrame(pa.table({"key": [0] * size, name: range(size)}))
        for name, size in zip("ab", sizes)
    )
    joined_df = two_sided_salted_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, right_df.join(left_df, "key"))
    assert max_partition_share(joined_df) < 0.4


def test_salted_self_join_distributes_single_key_across_partitions(cramped):
    df = cramped.createDataFrame(pa.table({"key": [0] * 600, "id": range(600)}))
    assert (
        max_partition_share(salted_join(df, df.toDF("key", "partner"), ["key"])) < 0.4
    )


def test_filter_by_keys_is_exact_and_null_safe(any_session):
    history_df = any_session.range(3000).selectExpr(
        "nullif(id DIV 3, 0) AS user", "id % 3 AS day", "id"
    )
    keys_df = history_df.filter("id % 50 = 0").drop("id")
    assert to_sorted_tuples(filter_by_keys(history_df, keys_df), "id") == [
        (row_id,) for row_id in range(0, 3000, 50)
    ]


def test_bitmap_prefilter_has_low_false_positive_rate(spark):
    filtered_df = prefilter_by_keys(spark.range(1_000_000), spark.range(10_000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 1000


def test_global_index_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_sorted_tuples(with_global_index(session.range(500), [desc("id")])) == [
        (n, 499 - n) for n in range(500)
    ]


def test_limit_must_be_positive(spark):
    session = spark.newSession()
    session.conf.set(Limit.FILE_ROWS.setting, "0")
    with pytest.raises(ValueError, match="spark.wayfold.fileRows"):
        Limit.FILE_ROWS.of(session.range(0))


@pytest.mark.parametrize("sizes", [(50_000, 30), (30, 50_000)])
def test_distance_join_balances_partitions_when_either_side_is_skewed(spark, sizes):
    left_df, right_df = (
        spark.range(size).selectExpr("id", "1e-9 * id + 0.01D AS lat", "0.01D AS lon")
        for size in sizes
    )
    assert max_partition_share(join_within_radius(left_df, right_df, 1)) < 0.45
