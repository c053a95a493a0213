"""Tests that the incremental user mart reprocesses messages only for affected weeks."""

from datetime import datetime, timedelta

from tests.support.results import to_sorted_tuples
from tests.support.tables import DARWIN, PERTH, SYDNEY, message
from tests.support.traffic import traffic
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.users import MessageHistory, UserMartStore

LONG_STAY = [
    message(1, str(datetime(2022, 1, 1) + timedelta(hours=3 * step)), SYDNEY)
    for step in range(1000)
]


def test_late_message_does_not_shuffle_full_sender_history(spark, raw_of, output):
    raw = raw_of(*LONG_STAY)
    store = UserMartStore(spark, output, ZoneIndex(raw.cities()))
    store.apply(0, raw.events())
    late = [
        message(1, "2022-02-01 01:00", PERTH),
        message(1, None, DARWIN, filed="2022-04-01"),
    ]
    with traffic() as metrics:
        store.apply(1, raw_of(*late).events())
    profile = store.table.read().first()
    assert (profile.home_city, profile.travel_array) == (
        "Sydney",
        ["Darwin", "Sydney", "Perth", "Sydney"],
    )
    assert metrics["shuffled"] < 0.3 * len(LONG_STAY)


def test_backfills_missing_weekly_state_from_message_history(spark, raw_of, output):
    raw = raw_of(*LONG_STAY)
    zones = ZoneIndex(raw.cities())
    MessageHistory(spark, f"{output}/messages", zones).add(0, raw.events())
    store = UserMartStore(spark, output, zones)
    store.apply(1, raw_of(message(1, "2022-06-01", PERTH)).events())
    assert to_sorted_tuples(
        store.table.read(), "act_city", "home_city", "travel_count"
    ) == [("Perth", "Sydney", 2)]
