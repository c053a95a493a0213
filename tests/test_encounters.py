"""Tests for the shuffle cost of encounter detection before the distance join."""

from tests.support.results import to_sorted_tuples
from tests.support.tables import SYDNEY, message, north_of
from tests.support.traffic import traffic
from wayfold.plans.places.neighbours import find_encounters


def test_shuffles_events_once_before_join_and_ignores_duplicates(raw_of):
    sparse_events = [
        message(user, "2022-03-01 10:00", north_of(SYDNEY, 3 * user))
        for user in range(300)
    ]
    encounter_events = [message(999, "2022-03-01 10:20", SYDNEY)] * 3
    with traffic() as metrics:
        encounters_df = find_encounters(
            raw_of(*sparse_events, sparse_events[0], *encounter_events).events()
        )
    assert to_sorted_tuples(
        encounters_df, "user_left", "user_right", "days", "min_distance_km"
    ) == [(0, 999, 1, 0.0)]
    assert metrics["shuffled"] < 1.5 * len(sparse_events)
