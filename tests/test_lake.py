"""The date-partitioned lake and the merged log: file layout, partition reloads and failure recovery."""

import math
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.results import assert_same_rows, to_sorted_tuples
from tests.support.tables import (
    PERTH,
    SYDNEY,
    with_delivery_date,
    message,
    subscription,
    write_table,
)
from wayfold.plans.lake.erasure import erase_users
from wayfold.plans.lake.importing import conform_to_schema, import_log
from wayfold.plans.lake.loading import MergedLog, append_deliveries, write_lake
from wayfold.plans.marts.refresh import write_marts
from wayfold.sources import schemas
from wayfold.sources.events import DateRange, read_log
from wayfold.sources.raw import RawLayer

FIRST, SECOND = date(2022, 3, 1), date(2022, 3, 2)


def with_null_event(row):
    return {**row, "event": None}


def test_lake_deduplicates_events_and_preserves_values(raw_of, output):
    events = [
        message(1, "2022-03-01", SYDNEY, message="ü\n" * 20_000),
        message(2, "2022-03-02", (999.0, None)),
    ]
    raw = raw_of(*events, *events, with_null_event(message(3, "2022-03-02")))
    assert to_sorted_tuples(write_lake(raw, output)) == [
        (FIRST, 2, 1, 0, 1, 1),
        (SECOND, 3, 1, 1, 1, 0),
    ]
    stored_df = read_log(raw.spark, f"{output}/events").select(*raw.log().columns)
    assert_same_rows(stored_df, raw_of(*events).log())
    assert {path.name for path in Path(output, "events").glob("date=*")} == {
        f"date={FIRST}",
        f"date={SECOND}",
    }


def test_reload_overwrites_only_target_partition_in_lake_and_quarantine(raw_of, output):
    valid_event = message(1, "2022-03-01", SYDNEY)
    repaired_event = message(2, "2022-03-02", PERTH)
    write_lake(raw_of(valid_event, with_null_event(repaired_event)), output)
    unaffected_files = set(Path(output, "events", f"date={FIRST}").iterdir())

    corrected_raw = raw_of(repaired_event, message(3, "2022-03-01"))
    assert to_sorted_tuples(
        write_lake(corrected_raw, output, DateRange.only(SECOND))
    ) == [(SECOND, 1, 0, 0, 1, 1)]
    assert set(Path(output, "events", f"date={FIRST}").iterdir()) == unaffected_files


def test_skewed_partition_is_written_by_multiple_tasks(cramped, folder_of, output):
    folder = folder_of(
        message(0, "2022-03-02"), *(message(user, "2022-03-01") for user in range(100))
    )
    write_lake(RawLayer.in_folder(cramped, folder), output)
    file_counts = [
        len(list(Path(output, "events", f"date={day}").glob("*.parquet")))
        for day in (FIRST, SECOND)
    ]
    assert file_counts[0] > 1 and file_counts[1] == 1


def test_lake_passes_mart_schema_validation(raw_of, output):
    raw = raw_of(message(1, "2022-03-01", SYDNEY))
    write_lake(raw, output)
    replace(raw, events_path=f"{output}/events").check_log()


def test_resumed_or_replayed_deliveries_create_no_duplicates(raw_of, output):
    known, late, undated = (
        message(1, day, SYDNEY) for day in ("2022-03-01", "2022-01-01", "2022-06-01")
    )
    inbox = [
        *with_delivery_date(
            "2022-06-01", {**known, "lat": 1.0}, late, late, {**undated, "date": None}
        ),
        *with_delivery_date("2022-06-02", {**late, "lat": 2.0}, undated),
    ]
    raw = raw_of(known, known, inbox=inbox)
    merged_log = MergedLog(raw.spark, output)
    merged_log.start_from(raw.log())
    merged_log.append(raw.inbox().filter("delivered_on = '2022-06-01'"))

    for _ in range(2):
        outcomes = to_sorted_tuples(
            append_deliveries(raw, output), "event_id", "delivered_on", "outcome"
        )
        assert [outcome for *_, outcome in outcomes] == [
            "known",
            "appended",
            "resent",
            "quarantined",
            "appended",
        ]
        assert to_sorted_tuples(merged_log.read(), "lat") == [(SYDNEY[0],)] * 3
        assert to_sorted_tuples(
            raw.spark.read.parquet(merged_log.quarantine_path), "event_id"
        ) == [(undated["event_id"],)]


def test_append_ignores_task_output_from_killed_job(raw_of, output):
    inbox = with_delivery_date("2022-06-01", message(1, "2022-03-02", SYDNEY))
    raw = raw_of(message(1, "2022-03-01", SYDNEY), inbox=inbox)
    merged_log = MergedLog(raw.spark, output)
    merged_log.start_from(raw.log())
    # Simulate the output of a task that finished before its job was killed.
    write_table(
        Path(
            merged_log.path,
            "_temporary/0/task_0_0000_m_0",
            f"date={SECOND}",
            "0.parquet",
        ),
        schemas.INBOX,
        inbox,
    )

    merged_log.append(raw.inbox())
    assert to_sorted_tuples(merged_log.read(), "date") == [(FIRST,), (SECOND,)]


def make_loosely_typed_log(spark, sender="7"):
    """Return two identical rows for each of two days, with numbers as strings and a timezone-aware timestamp."""
    event_expr = f"""struct('{sender}' AS message_from, '2022-03-13 02:30:00.5' AS datetime,
                        TIMESTAMP '2022-03-13 02:30:00Z' AS message_ts, array('tag') AS tags)"""
    date_expr = "concat('2022-03-0', 1 + id % 2)"
    return spark.range(4).selectExpr(
        f"{date_expr} AS date", "'-33.9' AS lat", "151 AS lon", f"{event_expr} AS event"
    )


def test_imports_loosely_typed_log_by_day_with_unique_ids(spark, tmp_path, output):
    make_loosely_typed_log(spark).write.parquet(str(tmp_path / "loose"))
    for day in (FIRST, SECOND, SECOND):
        import_log(
            RawLayer(spark, events_path=str(tmp_path / "loose")),
            output,
            DateRange.only(day),
            convert=True,
        )

    imported_raw = RawLayer(spark, events_path=f"{output}/events")
    sent_at = datetime(2022, 3, 13, 2, 30)
    assert imported_raw.events().select("event_id").distinct().count() == 2
    assert to_sorted_tuples(
        imported_raw.events(),
        "date",
        "lat",
        "actor",
        "message_to",
        "message_ts",
        "datetime",
    ) == [
        (day, -33.9, 7, None, sent_at, sent_at.replace(microsecond=500_000))
        for day in (FIRST, SECOND)
    ]
    with pytest.raises(schemas.SchemaMismatch, match="lat is string"):
        import_log(RawLayer(spark, events_path=str(tmp_path / "loose")), output)


def test_imported_ids_depend_only_on_distinct_rows_of_each_day(spark, tmp_path):
    rows = [
        message(1, "2022-03-02", position)
        for position in ((0.0, 5.0), (-0.0, 5.0), (math.nan, 5.0), (math.nan, 5.0))
    ]
    rows += [
        with_null_event(rows[0]),
        {**rows[0], "event": {}},
        message(1, "2022-03-01", SYDNEY),
    ]

    def import_rows(name, rows, date_range):
        write_table(tmp_path / name / "log.parquet", schemas.EVENT_LOG[1:], rows)
        return import_log(
            RawLayer(spark, events_path=str(tmp_path / name)),
            str(tmp_path / f"{name}-lake"),
            date_range,
        )

    full_import_df = import_rows("all", rows, DateRange()).filter(f"date = '{SECOND}'")
    daily_import_df = import_rows("one", rows[::-1] * 2, DateRange.only(SECOND))
    assert to_sorted_tuples(full_import_df, "copies") == [(1,), (1,), (2,), (2,)]
    assert_same_rows(full_import_df.drop("copies"), daily_import_df.drop("copies"))


def test_erasure_rewrites_only_affected_partitions_and_restates_marts(raw_of, output):
    log = [
        row
        for user in (1, 2)
        for row in (
            message(user, "2022-03-01", SYDNEY),
            subscription(user, 7, "2022-03-01"),
        )
    ]
    later_events = [
        message(3, "2022-03-02", to=1),
        message(2, "2022-03-03", reaction_from=1),
        message(2, "2022-03-04", to=3),
    ]
    unpartitioned_raw = raw_of(*log, *later_events)
    write_lake(unpartitioned_raw, output)
    raw = replace(unpartitioned_raw, events_path=f"{output}/events")
    marts_path = f"{output}/marts"
    write_marts(raw, marts_path)
    unaffected_files = set(Path(raw.events_path, "date=2022-03-04").iterdir())

    assert to_sorted_tuples(
        erase_users(raw, marts_path, raw.spark.range(1, 2).toDF("user_id"))
    ) == [
        ("events", "2022-03-01", 4, 2, 2, 0, 0),
        ("events", "2022-03-02", 1, 1, 0, 0, 1),
        ("events", "2022-03-03", 1, 0, 1, 0, 0),
        ("events", "2022-03-04", 1, 1, 0, 0, 0),
        ("friend_recommendations", "all", 1, 0, 1, 0, 0),
        ("user_mart", "all", 2, 1, 1, 0, 0),
        ("zone_mart", "all", 1, 1, 0, 0, 1),
    ]
    assert to_sorted_tuples(raw.events(), "actor", "message_to") == [
        (2, None),
        (2, None),
        (2, 3),
        (3, None),
    ]
    assert set(Path(raw.events_path, "date=2022-03-04").iterdir()) == unaffected_files
    with pytest.raises(ValueError, match="partitioned by date"):
        erase_users(unpartitioned_raw, marts_path, raw.spark.range(0).toDF("user_id"))


def test_import_fails_on_invalid_cast(spark):
    with pytest.raises(Exception, match="seven"):
        conform_to_schema(make_loosely_typed_log(spark, sender="seven")).collect()


def test_conforming_log_is_imported_unchanged(spark, awkward_tables):
    log_df = RawLayer.in_folder(spark, awkward_tables).log()
    assert (
        conform_to_schema(log_df).exceptAll(log_df).count() == 0
        and conform_to_schema(log_df).count() == log_df.count()
    )


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        DateRange(SECOND, FIRST)
