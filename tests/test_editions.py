"""Tests for counting the rows changed by an edition of a published mart."""

from tests.support.results import to_sorted_tuples
from tests.support.traffic import collect_row_metrics
from wayfold.plans.incremental.publication import count_edition_changes
from wayfold.sources.batches import KeyedTable
from wayfold.sources.sinks import publish_mart


def counts_after_three_changes(spark, output, **table_options):
    table = KeyedTable(
        spark, f"{output}/state", "id BIGINT, value BIGINT", ["id"], **table_options
    )
    table.upsert(0, spark.range(1000).selectExpr("id", "0L AS value"))
    changes = [
        (1, 5, "changed"),
        (2, 0, "changed"),
        (3, 0, "removed"),
        (1000, 0, "added"),
    ]
    table.merge(
        1, spark.createDataFrame(changes, "id BIGINT, value BIGINT, change_type STRING")
    )
    return count_edition_changes(table, 1, publish_mart(table.read(), output, "values"))


def test_unchanged_rows_are_counted_without_shuffle(spark, output):
    counts_df = counts_after_three_changes(spark, output)
    assert to_sorted_tuples(counts_df) == [(1000, 1, 1, 1)]
    assert collect_row_metrics(counts_df)["shuffled"] < 100


def test_deletion_is_counted_when_table_is_stored_as_snapshot(spark, output):
    assert to_sorted_tuples(
        counts_after_three_changes(spark, output, snapshot_every=1)
    ) == [(1000, 1, 1, 1)]
