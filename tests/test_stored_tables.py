"""Batch-updated tables, and intermediate tables materialized in the shared folder."""

import random
from pathlib import Path

import pytest

from tests.support.faults import stopped_before_marking
from tests.support.results import to_sorted_tuples
from wayfold.sources import files
from wayfold.sources.batches import AppendTable, HistoryTable, KeyedTable
from wayfold.sources.workspace import (
    drop_materialized,
    materialize,
    scratch_space,
    get_shared_folder,
)


def test_batch_is_visible_only_after_commit_and_never_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id BIGINT")
    with stopped_before_marking("batch=0/_COMPLETE"):
        table.append(0, spark.range(9))
    assert to_sorted_tuples(table.read()) == []

    table.append(0, spark.range(2))
    table.append(0, spark.range(5))
    table.append(10, spark.range(7, 8))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (7,)]
    assert to_sorted_tuples(table.read_batches([0]), "id") == [(0,), (1,)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, output):
    table = KeyedTable(spark, output, "id INT, value INT", ["id"], snapshot_every=3)
    rng, expected_states = random.Random(1), [{}]
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.choice(["added", "added", "removed"]))
            for key in rng.sample(range(9), 4)
        ]
        table.merge(
            batch_id,
            spark.createDataFrame(
                changes, "id INT, value INT, change_type STRING"
            ).coalesce(1),
        )
        state = {
            **expected_states[-1],
            **{
                key: None if change_type == "removed" else value
                for key, value, change_type in changes
            },
        }
        expected_states.append(
            {key: value for key, value in state.items() if value is not None}
        )
        assert [
            dict(to_sorted_tuples(table.read(before=bound)))
            for bound in (batch_id, batch_id + 1)
        ] == expected_states[-2:]

    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
    assert len(list(Path(output).iterdir())) == 5


def test_history_table_is_compacted_and_append_is_idempotent(spark, output):
    history = HistoryTable(spark, output, "id BIGINT", sorted_by="id", snapshot_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        assert to_sorted_tuples(
            history.append(
                batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
        ) == [(batch_id,)]
    assert (
        to_sorted_tuples(history.read()) == [(row_id,) for row_id in range(5)]
        and history.read(before=4).count() == 4
    )
    assert len({path.split("/")[-2] for path in history.read().inputFiles()}) == 1


def test_history_key_lookup_pushes_down_range_filters(spark, output):
    history = HistoryTable(spark, output, "date DATE", sorted_by="date")
    dates_df = spark.range(1000).selectExpr(
        "date_from_unix_date(int(nullif(id, 0))) AS date", "id"
    )
    history.append(0, dates_df)
    filtered_df = history.read(
        among=dates_df.filter("id < 50 OR id = 900").select("date")
    )
    assert filtered_df.count() == 51
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_drop_materialized_deletes_only_intermediate_tables(spark, output):
    spark.range(3).write.parquet(output)
    source_df = spark.read.parquet(output)
    materialized_df = materialize(spark.range(3))
    drop_materialized(source_df, materialized_df)
    assert source_df.count() == 3 and not any(
        files.exists(spark, path) for path in materialized_df.inputFiles()
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        scratch_files = materialize(outer_df).inputFiles()
        raise ZeroDivisionError
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert outer_df.count() == 3
