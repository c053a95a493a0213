"""Tests for rows read when applying a delivery backlog, and for correctness of the read optimizations."""

from functools import partialmethod

import pytest

from tests.support.results import assert_same_rows, run_sql_definition, to_sorted_tuples
from tests.support.tables import (
    DARWIN,
    PERTH,
    SYDNEY,
    with_delivery_date,
    event,
    message,
    reaction,
    subscription,
)
from tests.support.traffic import collect_row_metrics, traffic
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.friends import RecommendationStore
from wayfold.plans.incremental.ledger import BatchLedger
from wayfold.plans.incremental.publication import publish_deliveries
from wayfold.plans.marts.refresh import read_marts
from wayfold.sources.batches import HistoryTable
from wayfold.sources.raw import RawLayer


def test_pending_deliveries_share_one_scan_per_history_table(raw_of, output):
    log = [
        message(1, "2022-01-01", SYDNEY),
        *(message(1, "2022-03-01", SYDNEY) for _ in range(2000)),
    ]
    inbox = [
        row
        for day in ("2022-06-01", "2022-06-02")
        for row in with_delivery_date(day, message(1, day, PERTH))
    ]
    publish_deliveries(raw_of(*log), output)
    with traffic() as metrics:
        publish_deliveries(raw_of(*log, inbox=inbox), output)
    assert metrics["read"] < 3.5 * len(log)


def test_reading_a_delivery_skips_other_pending_deliveries(spark, folder_of, output):
    session, rows_read = spark.newSession(), {}
    session.conf.set("parquet.page.row.count.limit", 100)
    days = [f"2022-06-0{number}" for number in range(1, 6)]
    inbox = [
        row
        for _ in range(400)
        for day in days
        for row in with_delivery_date(day, reaction(1, day))
    ]
    ledger = BatchLedger(RawLayer.in_folder(session, folder_of(inbox=inbox)), output)
    ledger.catch_up(
        lambda batch_id, events_df: rows_read.update(
            {batch_id: collect_row_metrics(events_df)["read"]}
        )
    )
    assert all(400 <= rows_read[batch_id] < 800 for batch_id in range(1, 6))


def test_stored_contacts_are_scanned_once_for_both_directions(spark, raw_of, output):
    raw = raw_of(*(message(user, "2022-03-01", to=user + 1) for user in range(1000)))
    store = RecommendationStore(spark, output, ZoneIndex(raw.cities()))
    store.apply(0, raw.events())
    new_events = [
        row
        for user in (5, 6, 7)
        for row in (subscription(user, 7), message(user, "2022-06-01", SYDNEY))
    ]
    with traffic() as metrics:
        store.apply(1, raw_of(*new_events).events())
    assert to_sorted_tuples(store.table.read(), "user_left", "user_right") == [(5, 7)]
    assert 1000 <= metrics["read"] < 1500


def test_edge_case_backlog_matches_full_rebuild_across_compaction(
    spark, folder_of, output, monkeypatch
):
    monkeypatch.setattr(
        HistoryTable, "__init__", partialmethod(HistoryTable.__init__, snapshot_every=2)
    )
    late_reaction = reaction(2, "2022-01-10 12:00", SYDNEY)
    log = [
        message(user, day, SYDNEY)
        for user in (1, 2, 3)
        for day in ("2022-01-10", "2022-01-12", "2022-02-20")
    ]
    log += [subscription(user, 7) for user in (1, 2, 3)]
    log += [
        log[0],
        event("2022-01-10", PERTH),
        message(1, None, DARWIN, filed="2022-01-20"),
    ]
    late_message = message(1, "2022-01-11", PERTH)
    inbox = [
        *with_delivery_date(
            "2022-06-01",
            late_message,
            late_message,
            log[1],
            event("2022-01-10", PERTH),
            message(3, "2021-12-31", PERTH),
        ),
        *with_delivery_date(
            "2022-06-02",
            late_message,
            late_reaction,
            message(1, None, PERTH, filed="2022-01-21"),
        ),
        *with_delivery_date(
            "2022-06-03",
            message(3, "2021-12-30", DARWIN, to=2),
            message(1, "2022-01-13", DARWIN),
        ),
    ]
    folder = folder_of(*log, inbox=inbox)
    publish_deliveries(RawLayer.in_folder(spark, folder), output)
    for mart, published_df in read_marts(spark, output):
        assert_same_rows(
            published_df, run_sql_definition(f"{mart.name}_over_merged_log", folder)
        )
