"""Incremental mart updates: which rows each delivery rewrites, and recovery from failures just before a commit."""

from datetime import date
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.faults import stopped_before_marking
from tests.support.results import assert_same_rows, run_sql_definition, to_sorted_tuples
from tests.support.tables import (
    PERTH,
    SYDNEY,
    with_delivery_date,
    message,
    reaction,
    subscription,
    write_inbox,
)
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.friends import (
    RecommendationStore,
    update_recommendations,
)
from wayfold.plans.incremental.publication import publish_deliveries
from wayfold.plans.incremental.users import update_user_mart
from wayfold.plans.incremental.zones import update_zone_mart
from wayfold.sources.batches import KeyedTable
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import mart_folder


@pytest.fixture
def folder(folder_of):
    """Input whose late events split a home stay, backdate a user's first day, and supersede an event by lower id."""
    lower_id_event = reaction(2, "2022-01-10 12:00", SYDNEY)
    log = [
        message(user, day, SYDNEY)
        for user in (1, 2, 3)
        for day in ("2022-01-10", "2022-02-20")
    ]
    inbox = [
        *with_delivery_date(
            "2022-06-01",
            message(1, "2022-02-01", PERTH),
            lower_id_event,
            {**log[-1], "lat": 0.0},
        ),
        *with_delivery_date(
            "2022-06-02",
            message(3, "2021-12-31", PERTH),
            message(4, "2022-06-02", PERTH),
        ),
    ]
    return folder_of(*log, inbox=inbox)


def list_parquet_files(output):
    return set(Path(output).rglob("*.parquet"))


def test_delivery_rewrites_only_affected_users(spark, folder, output):
    mart_df = update_user_mart(RawLayer.in_folder(spark, folder), output)
    assert to_sorted_tuples(mart_df, "user_id", "home_city", "travel_count") == [
        (1, None, 3),
        (2, "Sydney", 1),
        (3, "Sydney", 2),
        (4, None, 1),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{output}/mart/slot-1"), "user_id") == [
        (1,)
    ]


@pytest.mark.parametrize("marker", ["mart/slot-1/_COMPLETE-1-1", "applied/1"])
@pytest.mark.parametrize(
    ("update", "definition"),
    [
        (update_user_mart, "user_mart_incremental"),
        (update_zone_mart, "zone_mart_incremental"),
    ],
)
def test_update_resumes_after_failure_and_is_idempotent(
    spark, folder, output, update, definition, marker
):
    raw = RawLayer.in_folder(spark, folder)
    with stopped_before_marking(marker):
        update(raw, output)
    assert_same_rows(update(raw, output), run_sql_definition(definition, folder))

    files_before_rerun = list_parquet_files(output)
    update(raw, output)
    assert list_parquet_files(output) == files_before_rerun


def stored_recommendations(raw, output):
    update_recommendations(raw, output)
    return RecommendationStore(raw.spark, output, ZoneIndex(raw.cities())).table.read()


@pytest.mark.parametrize(
    ("update", "mart"),
    [
        (update_user_mart, "user_mart"),
        (update_zone_mart, "zone_mart"),
        (stored_recommendations, "friend_recommendations"),
    ],
)
def test_applies_backfilled_and_same_day_rows_without_newer_delivery(
    spark, folder_of, output, update, mart
):
    def make_delivery(day, user):
        return with_delivery_date(
            day, message(user, "2022-06-01", PERTH), subscription(user, 7)
        )

    inbox = make_delivery("2022-06-02", 1)
    folder = folder_of(inbox=inbox)
    raw = RawLayer.in_folder(spark, folder)
    update(raw, output)
    write_inbox(
        folder, inbox + make_delivery("2022-06-01", 2) + make_delivery("2022-06-02", 3)
    )
    assert_same_rows(
        update(raw, output), run_sql_definition(f"{mart}_over_merged_log", folder)
    )

    files_before_rerun = list_parquet_files(output)
    update(raw, output)
    assert list_parquet_files(output) == files_before_rerun


def test_publishes_every_delivery_as_plain_parquet_after_failure(
    spark, folder_of, output
):
    log = [
        row
        for user in (1, 2)
        for row in (subscription(user, 7), message(user, "2022-03-01", SYDNEY))
    ]
    inbox = with_delivery_date(
        "2022-06-01", message(2, "2022-06-01", PERTH)
    ) + with_delivery_date("2022-06-02", log[0])
    folder = folder_of(*log, inbox=inbox)
    with stopped_before_marking("editions/batch=1/_COMPLETE"):
        publish_deliveries(RawLayer.in_folder(spark, folder), output)
    editions_df = publish_deliveries(RawLayer.in_folder(spark, folder), output)
    first_day = date(2022, 6, 1)
    second_day = date(2022, 6, 2)
    assert to_sorted_tuples(editions_df) == [
        (0, "friend_recommendations", None, 1, 1, 0, 0),
        (0, "user_mart", None, 2, 2, 0, 0),
        (0, "zone_mart", None, 1, 1, 0, 0),
        (1, "friend_recommendations", first_day, 0, 0, 0, 1),
        (1, "user_mart", first_day, 2, 0, 1, 0),
        (1, "zone_mart", first_day, 2, 1, 0, 0),
        (2, "friend_recommendations", second_day, 0, 0, 0, 0),
        (2, "user_mart", second_day, 2, 0, 0, 0),
        (2, "zone_mart", second_day, 2, 0, 0, 0),
    ]
    for mart in ("user_mart", "zone_mart", "friend_recommendations"):
        assert_same_rows(
            pq.read_table(mart_folder(output, mart)),
            run_sql_definition(f"{mart}_over_merged_log", folder),
        )
    assert not list(Path(output).rglob("changes"))


def test_zone_mart_stays_correct_across_snapshots(
    spark, awkward_tables, output, monkeypatch
):
    monkeypatch.setattr(
        KeyedTable, "__init__", partialmethod(KeyedTable.__init__, snapshot_every=2)
    )
    mart_df = update_zone_mart(RawLayer.in_folder(spark, awkward_tables), output)
    assert_same_rows(
        mart_df, run_sql_definition("zone_mart_incremental", awkward_tables)
    )


def test_recommendations_update_across_daily_deliveries(spark, folder_of, output):
    log = [
        row
        for user in (1, 2, 3)
        for row in (subscription(user, 7), message(user, "2022-03-01", SYDNEY))
    ]
    inbox = with_delivery_date(
        "2022-06-01", message(3, "2022-06-01", to=2), message(1, "2022-06-01", SYDNEY)
    )
    folder = folder_of(*log, message(4, "2022-03-01", SYDNEY), inbox=inbox)
    raw = RawLayer.in_folder(spark, folder)
    change_columns = ("user_left", "user_right", "change_type")
    for _ in range(2):
        changes_df = update_recommendations(raw, output)
        assert to_sorted_tuples(changes_df, *change_columns) == [
            (1, 2, "changed"),
            (1, 3, "changed"),
            (2, 3, "removed"),
        ]

    write_inbox(
        folder,
        inbox
        + with_delivery_date(
            "2022-06-02", subscription(4, 7), message(2, "2022-06-02", PERTH)
        ),
    )
    changes_df = update_recommendations(raw, output)
    assert to_sorted_tuples(changes_df, *change_columns) == [
        (1, 2, "removed"),
        (1, 4, "added"),
        (3, 4, "added"),
    ]
    stored_df = RecommendationStore(spark, output, ZoneIndex(raw.cities())).table.read()
    assert_same_rows(
        stored_df, run_sql_definition("friend_recommendations_over_merged_log", folder)
    )
