"""Tests for the user mart's business rules, with one hand-written user per case."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.results import to_sorted_tuples
from tests.support.tables import (
    DARWIN,
    MELBOURNE,
    PERTH,
    SYDNEY,
    append_events,
    message,
    north_of,
    reaction,
    write_tables,
)
from wayfold.plans.marts.users import user_mart, write_snapshots, write_user_mart
from wayfold.sources.events import DateRange


def make_user_messages(user_id, *visits):
    return [message(user_id, timestamp, position) for timestamp, position in visits]


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    events = [
        *make_user_messages(1, ("2022-01-01", SYDNEY), ("2022-01-27", SYDNEY)),
        *make_user_messages(2, ("2022-01-01", SYDNEY), ("2022-01-28", SYDNEY)),
        *make_user_messages(
            3, ("2022-03-01", SYDNEY), ("2022-01-01", SYDNEY), ("2022-02-01", PERTH)
        ),
        *make_user_messages(
            4,
            ("2022-01-01", PERTH),
            ("2022-02-20", PERTH),
            ("2022-03-01", DARWIN),
            ("2022-04-01", DARWIN),
        ),
        *make_user_messages(4, ("2022-04-02", MELBOURNE)),
        *make_user_messages(
            5, ("2022-01-01", north_of(SYDNEY, 5)), ("2022-01-01", north_of(PERTH, 2))
        ),
        *make_user_messages(6, ("2022-01-01", DARWIN), ("2022-01-01", PERTH)),
        message(7, None, PERTH, filed="2022-05-01"),
        message(8, "2022-01-01", SYDNEY),
        message(8, None, PERTH, filed="2022-05-01"),
        message(9, "2022-04-02 15:59", SYDNEY),
        message(10, "2022-04-02 16:01", SYDNEY),
        message(11, "2022-03-13 02:30", DARWIN),
        message(12, "2022-01-01", (float("nan"), 151.0)),
        reaction(13, "2022-01-01", SYDNEY),
    ]
    rows = (
        user_mart(spark, write_tables(tmp_path_factory.mktemp("raw"), events * 2))
        .toArrow()
        .to_pylist()
    )
    return {row["user_id"]: row for row in rows}


def test_home_city_requires_27_day_stay_regardless_of_inactivity(mart):
    assert (mart[1]["home_city"], mart[2]["home_city"]) == (None, "Sydney")


def test_returning_to_city_starts_new_stay(mart):
    assert mart[3]["travel_array"] == ["Sydney", "Perth", "Sydney"]
    assert (mart[3]["travel_count"], mart[3]["home_city"]) == (3, None)


def test_home_city_uses_latest_qualifying_stay_not_longest(mart):
    assert (mart[4]["home_city"], mart[4]["act_city"]) == ("Darwin", "Melbourne")


def test_timestamp_ties_prefer_message_closest_to_its_city_then_first(mart):
    assert (mart[5]["travel_array"], mart[6]["travel_array"]) == (["Perth"], ["Darwin"])


def test_null_timestamps_sort_first(mart):
    assert (mart[7]["act_city"], mart[7]["local_time"]) == ("Perth", None)
    assert mart[8]["travel_array"] == ["Perth", "Sydney"]


def test_local_time_follows_daylight_saving(mart):
    assert (mart[9]["local_time"], mart[10]["local_time"]) == (
        datetime(2022, 4, 3, 2, 59),
        datetime(2022, 4, 3, 2, 1),
    )


def test_converts_timestamp_in_session_timezone_dst_gap(mart):
    assert mart[11]["local_time"] == datetime(2022, 3, 13, 12)


def test_includes_only_message_senders_with_valid_coordinates(mart):
    assert set(mart) == set(range(1, 12))


def test_rerun_overwrites_previous_output(raw_of, output):
    raw = raw_of(
        *make_user_messages(1, ("2022-01-01", SYDNEY), ("2022-01-03", SYDNEY)),
        message(2, "2022-01-02", PERTH)
    )
    assert to_sorted_tuples(
        write_user_mart(raw, output, home_min_days=2), "user_id", "home_city"
    ) == [(1, "Sydney"), (2, None)]
    write_user_mart(raw, output, DateRange.only(date(2022, 1, 2)))
    assert to_sorted_tuples(raw.spark.read.parquet(output), "user_id") == [(2,)]


def test_rebuilding_snapshot_preserves_other_partitions(raw_of, output):
    raw = raw_of(*make_user_messages(1, ("2022-01-05", SYDNEY), ("2022-02-05", SYDNEY)))
    write_snapshots(raw, output)
    january_files = set(Path(output, "as_of=2022-01-31").iterdir())

    append_events(Path(raw.events_path).parent, [message(1, "2022-01-20", PERTH)])
    snapshots = write_snapshots(raw, output, DateRange.only(date(2022, 2, 28)))
    assert to_sorted_tuples(snapshots, "as_of", "travel_count") == [
        (date(2022, 1, 31), 1),
        (date(2022, 2, 28), 3),
    ]
    assert set(Path(output, "as_of=2022-01-31").iterdir()) == january_files
