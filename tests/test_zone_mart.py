"""Tests for the zone mart's business rules."""

from datetime import date

from tests.support.results import to_sorted_tuples
from tests.support.tables import PERTH, SYDNEY, event, message, north_of, reaction
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.marts.zones import build_zone_mart

COUNT_COLUMNS = ("week_message", "week_reaction", "week_subscription", "week_user")


def mart(raw, per_event=False):
    return build_zone_mart(raw.events(), ZoneIndex(raw.cities()), per_event)


def test_deduplicates_by_user_position_and_day_unless_per_event(raw_of):
    events = [
        reaction(1, "2022-03-01 12:00", SYDNEY),
        message(1, "2022-03-01 09:00", SYDNEY),
        message(1, "2022-03-01 10:00", north_of(SYDNEY, 0.01)),
    ]
    raw = raw_of(*events, *events)
    assert to_sorted_tuples(mart(raw), *COUNT_COLUMNS) == [(1, 1, 0, 1)]
    assert to_sorted_tuples(mart(raw, per_event=True), *COUNT_COLUMNS) == [(2, 1, 0, 1)]


def test_week_spanning_month_boundary_produces_two_rows(raw_of):
    raw = raw_of(
        *(message(1, day, SYDNEY) for day in ("2022-01-31", "2022-02-01", "2022-02-07"))
    )
    assert to_sorted_tuples(
        mart(raw), "month", "week", "week_message", "month_message", "month_user"
    ) == [
        (date(2022, 1, 1), date(2022, 1, 31), 1, 1, 1),
        (date(2022, 2, 1), date(2022, 1, 31), 1, 2, 0),
        (date(2022, 2, 1), date(2022, 2, 7), 1, 2, 0),
    ]


def test_new_user_is_counted_in_zone_of_earliest_event(raw_of):
    raw = raw_of(
        message(1, "2022-03-01 12:00", SYDNEY), reaction(1, "2022-03-01 08:00", PERTH)
    )
    assert to_sorted_tuples(mart(raw), "zone_id", "week_user") == [("1", 0), ("3", 1)]


def test_handles_events_with_no_type_or_multiple_types(raw_of):
    raw = raw_of(
        event(where=SYDNEY),
        message(1, "2022-03-01", PERTH, reaction_from=2, subscription_user=3),
    )
    assert to_sorted_tuples(mart(raw), "zone_id", *COUNT_COLUMNS) == [
        ("1", 0, 0, 0, 0),
        ("3", 1, 1, 1, 1),
    ]
