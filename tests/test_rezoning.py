"""Full-history zone assignment: how much data it scans, and that scanning less leaves the counts unchanged."""

from unittest import mock

from tests.support.results import assert_same_rows, run_sql_definition, to_sorted_tuples
from tests.support.tables import PERTH, SYDNEY, event, message, reaction
from tests.support.traffic import collect_row_metrics
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.marts.rezoning import store_zoned_tables
from wayfold.plans.marts.zones import build_zone_mart
from wayfold.sources.raw import RawLayer

SYDNEY_MESSAGES = [message(user, "2022-03-01", SYDNEY) for user in range(500)]


def test_counts_events_and_new_users_in_single_scan(raw_of):
    raw = raw_of(*SYDNEY_MESSAGES)
    assert collect_row_metrics(build_zone_mart(raw.events(), ZoneIndex(raw.cities())))[
        "read"
    ] == len(SYDNEY_MESSAGES)


def test_zone_index_is_built_once_for_all_tables(raw_of, output):
    with mock.patch.object(
        ZoneIndex, "__init__", autospec=True, side_effect=ZoneIndex.__init__
    ) as mock_init:
        store_zoned_tables(raw_of(SYDNEY_MESSAGES[0]), output)
    assert mock_init.call_count == 1


def test_zone_mart_picks_lowest_id_and_handles_duplicates_and_null_actor_or_time(
    spark, folder_of
):
    null_time_event = message(1, None, PERTH, filed="2022-03-01")
    log = [
        null_time_event,
        null_time_event,
        reaction(1, "2022-03-01 12:00", PERTH),
        reaction(1, "2022-03-01 06:00", SYDNEY),
    ]
    log += [
        event("2022-03-01", SYDNEY, message_id=1),
        {**event("2022-03-01", SYDNEY), "event": None},
    ]
    folder = folder_of(*reversed(log))
    raw = RawLayer.in_folder(spark, folder)
    mart_df = build_zone_mart(raw.events(), ZoneIndex(raw.cities()))
    assert to_sorted_tuples(
        mart_df, "zone_id", "week_message", "week_reaction", "week_user"
    ) == [("1", 1, 1, 0), ("3", 1, 0, 1)]
    assert_same_rows(mart_df, run_sql_definition("zone_mart", folder))
