"""The zone mart: messages, reactions, subscriptions and new users per zone, by week and by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import activity
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.defaults import RUN_DAY
from wayfold.sources.events import ALL_DAYS, DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import overwrite_table
from wayfold.sources.workspace import new_work_folder


def build_zone_mart(
    events: DataFrame, zones: ZoneIndex, per_event: bool = False
) -> DataFrame:
    """Aggregate activity by month, week and zone. Unless `per_event`, an actor counts once per position and day."""
    located = activity.located_activity(events)
    deduped = (
        located.distinct()
        if per_event
        else activity.deduplicate_by_place_and_day(located)
    )
    return activity.with_month_totals(
        sum_by_key(
            [activity.weekly_count_contributions(deduped, zones)],
            activity.ZONE_WEEK_KEYS,
        )
    )


def write_zone_mart(
    raw: RawLayer,
    output: str,
    days: DateRange = ALL_DAYS,
    per_event: bool = False,
    zones: ZoneIndex | None = None,
) -> DataFrame:
    """Build the zone mart from the given date range, overwrite the stored table and return it."""
    return overwrite_table(
        build_zone_mart(raw.events(days), zones or ZoneIndex(raw.cities()), per_event),
        output,
    )


def zone_mart(
    spark: SparkSession,
    folder: str,
    days: DateRange = ALL_DAYS,
    per_event: bool = False,
) -> DataFrame:
    """Write weekly and monthly activity counts for each zone.

    Returns one row per month, week and zone. Unless `per_event`, a user counts once per position and day.
    """
    raw = RawLayer.in_folder(spark, folder).with_frozen_cities()
    return write_zone_mart(raw, new_work_folder(spark, "zone_mart"), days, per_event)


def zone_mart_one_day(
    spark: SparkSession, folder: str, day: date = RUN_DAY
) -> DataFrame:
    """Write the zone mart for a single day.

    No earlier history is read, so every active user counts as new.
    """
    return zone_mart(spark, folder, DateRange.only(day))


def zone_mart_per_event(
    spark: SparkSession, folder: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Write the zone mart, counting all of a user's repeated events at the same position.

    The grain matches `zone_mart`, but the counts measure event volume rather than presence.
    """
    return zone_mart(spark, folder, days, per_event=True)
