"""Physical plan properties required for the jobs to scale."""

import contextlib
import io
import re
from dataclasses import replace
from datetime import date

import pytest

from tests.support.tables import SYDNEY, message
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.lake.loading import write_lake
from wayfold.plans.marts.friends import build_recommendations
from wayfold.plans.marts.users import build_user_mart
from wayfold.plans.marts.zones import build_zone_mart
from wayfold.plans.places.directory import coverage_gaps, usual_places
from wayfold.sources.events import DateRange
from wayfold.sources.raw import RawLayer


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def raw(spark, sample_tables):
    return RawLayer.in_folder(spark, sample_tables)


@pytest.fixture(scope="module")
def zones(raw):
    return ZoneIndex(raw.cities())


def test_zone_assignment_needs_no_join_or_shuffle_and_is_pruned_when_unused(raw, zones):
    zoned_df = zones.assign(raw.events())
    assert set(get_plan_operators(zoned_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }
    assert get_query_plan(zoned_df).count("array_min") == 1
    assert get_query_plan(zoned_df.groupBy("actor").count()).count("array_min") == 0


@pytest.mark.parametrize("build", [coverage_gaps, usual_places])
def test_distance_and_local_time_filters_do_not_repeat_zone_lookup(raw, zones, build):
    assert (
        get_query_plan(build(raw.events(), zones, raw.places())).count("array_min") == 1
    )


def test_user_mart_uses_one_scan_and_one_shuffle(raw, zones):
    operators = get_plan_operators(build_user_mart(raw.events(), zones))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_hot_user_rows_are_materialized_to_avoid_rescanning_log(
    cramped, awkward_tables
):
    raw = RawLayer.in_folder(cramped, awkward_tables)
    plan = get_query_plan(build_user_mart(raw.events(), ZoneIndex(raw.cities())))
    assert plan.count("ReadSchema: struct<event_id:bigint,date:date,lat") == 1


@pytest.mark.parametrize(
    "build", [build_user_mart, build_zone_mart, build_recommendations]
)
def test_marts_push_down_filters_prune_message_text_and_stay_in_jvm(raw, zones, build):
    plan = get_query_plan(build(raw.events(), zones))
    assert "message:string" not in plan and "PushedFilters: [IsNotNull" in plan
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


def test_single_day_mart_uses_partition_pruning(raw_of, zones, output):
    raw = raw_of(message(1, "2022-03-01", SYDNEY), message(1, "2022-03-02", SYDNEY))
    write_lake(raw, output)
    events_df = replace(raw, events_path=f"{output}/events").events(
        DateRange.only(date(2022, 3, 2))
    )
    assert re.search(
        r"PartitionFilters: \[.*>= 2022-03-02.*<= 2022-03-02",
        get_query_plan(build_zone_mart(events_df, zones)),
    )
