"""Tests for the I/O and shuffle cost of user erasure on retained events."""

from dataclasses import replace

import pytest

from tests.support.results import to_sorted_tuples
from tests.support.tables import event, message, reaction
from tests.support.traffic import traffic, without_broadcasts
from wayfold.limits import Limit
from wayfold.plans.lake.erasure import erase_users
from wayfold.plans.lake.loading import write_lake
from wayfold.plans.marts.refresh import write_marts
from wayfold.sources.raw import RawLayer


@pytest.mark.parametrize("broadcast_keys", [2, 1000])
def test_retained_events_are_written_once_without_shuffle(
    spark, folder_of, output, broadcast_keys
):
    session = without_broadcasts(spark)
    session.conf.set(Limit.BROADCAST_KEYS.setting, broadcast_keys)
    retained_events = [reaction(2, "2022-03-01") for _ in range(500)]
    affected_events = [
        message(1, "2022-03-01"),
        message(3, "2022-03-01", to=1),
        message(1, "2022-03-02"),
    ]
    source = RawLayer.in_folder(session, folder_of(*retained_events, *affected_events))
    write_lake(source, output)
    raw = replace(source, events_path=f"{output}/events")
    marts_path = f"{output}/marts"
    write_marts(raw, marts_path)

    with traffic() as metrics:
        erase_users(raw, marts_path, session.range(1, 2).toDF("user_id"))
    assert to_sorted_tuples(raw.events(), "actor", "message_to") == [(2, None)] * len(
        retained_events
    ) + [(3, None)]
    assert metrics["written"] < 1.5 * len(retained_events) and metrics[
        "shuffled"
    ] < 0.5 * len(retained_events)


def write_raw_partitioned_log(session, folder, output):
    """Write the date-partitioned log (keeping duplicate and empty rows) and marts; return (raw layer, marts path)."""
    source = RawLayer.in_folder(session, folder)
    source.log().write.parquet(f"{output}/events", partitionBy="date")
    raw = replace(source, events_path=f"{output}/events")
    write_marts(raw, f"{output}/marts")
    return raw, f"{output}/marts"


def test_events_to_erase_are_found_in_one_scan(spark, folder_of, output, monkeypatch):
    session = without_broadcasts(spark)
    session.conf.set(Limit.BROADCAST_KEYS.setting, 1)
    retained_events = [reaction(2, "2022-03-01") for _ in range(500)]
    folder = folder_of(
        *retained_events, message(1, "2022-03-01"), message(3, "2022-03-01", to=1)
    )
    raw, marts_path = write_raw_partitioned_log(session, folder, output)
    monkeypatch.setattr(
        "wayfold.plans.lake.erasure.write_marts", lambda raw, output: None
    )

    with traffic() as metrics:
        erase_users(raw, marts_path, session.range(1, 2).toDF("user_id"))
    # Expect five scans: one each to find, rewrite and compare the events, and two for the daily counts.
    assert metrics["read"] < 5.5 * len(retained_events)


@pytest.mark.parametrize("limit", [1, 1000])
def test_duplicates_empty_rows_and_false_positives_are_reported_and_preserved(
    spark, folder_of, output, limit
):
    session = without_broadcasts(spark)
    for setting in (Limit.BROADCAST_KEYS.setting, Limit.BITMAP_WORDS.setting):
        session.conf.set(setting, limit)
    retained_event = reaction(2, "2022-03-01")
    erased_event = message(1, "2022-03-02", to=1)
    log = [
        retained_event,
        retained_event,
        event("2022-03-01"),
        {**event("2022-03-01"), "event": None},
    ]
    log += [
        event("2022-03-01", message_to=1),
        erased_event,
        erased_event,
        message(2, "2022-03-03", to=3),
    ]
    raw, marts_path = write_raw_partitioned_log(session, folder_of(*log), output)
    # This many users saturate a one-word bitmap, making all other users false positives.
    users_df = session.createDataFrame(
        [(user,) for user in (1, 1, None, *range(100, 900))], "user_id BIGINT"
    )

    assert to_sorted_tuples(
        erase_users(raw, marts_path, users_df).filter("store = 'events'").drop("store")
    ) == [
        ("2022-03-01", 5, 5, 0, 0, 1),
        ("2022-03-02", 2, 0, 2, 0, 0),
        ("2022-03-03", 1, 1, 0, 0, 0),
    ]
    remaining = [(None, None)] * 3 + [(2, None), (2, None), (2, 3)]
    assert to_sorted_tuples(raw.events(), "actor", "message_to") == remaining
    for noop_users_df in (users_df, users_df.limit(0)):
        assert set(
            to_sorted_tuples(
                erase_users(raw, marts_path, noop_users_df),
                "deleted",
                "inserted",
                "updated",
            )
        ) == {(0, 0, 0)}
    assert to_sorted_tuples(raw.events(), "actor", "message_to") == remaining
