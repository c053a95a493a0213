"""The user mart: each user's current city, home city and travel history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, last_day, lit

from wayfold.functions.times import local_time
from wayfold.operators import trails
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.defaults import RUN_DAY
from wayfold.sources.events import ALL_DAYS, DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import read_with_schema_of, overwrite_days, overwrite_table
from wayfold.sources.workspace import materialize, new_work_folder


def build_user_mart(
    events: DataFrame, zones: ZoneIndex, home_min_days: int = trails.HOME_MIN_DAYS
) -> DataFrame:
    """Return the current city, local time, home city and ordered city history per sender of a geolocated message."""
    stays = trails.stays(trails.zoned_messages(events, zones, "timezone"))
    return trails.build_user_profiles(stays, min_days=home_min_days)


def write_user_mart(
    raw: RawLayer,
    output: str,
    days: DateRange = ALL_DAYS,
    home_min_days: int = trails.HOME_MIN_DAYS,
    zones: ZoneIndex | None = None,
) -> DataFrame:
    """Build the user mart from the given date range, overwrite the stored table and return it."""
    return overwrite_table(
        build_user_mart(
            raw.events(days), zones or ZoneIndex(raw.cities()), home_min_days
        ),
        output,
    )


def user_mart(
    spark: SparkSession, folder: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Write each user's current city, home city and travel history.

    Returns one row per user who sent a geolocated message in the date range.
    """
    raw = RawLayer.in_folder(spark, folder).with_frozen_cities()
    return write_user_mart(raw, new_work_folder(spark, "user_mart"), days)


def user_mart_one_day(
    spark: SparkSession, folder: str, day: date = RUN_DAY
) -> DataFrame:
    """Write the user mart for a single day's messages.

    One day is not enough to infer a home city, so `home_city` is always null.
    """
    return user_mart(spark, folder, DateRange.only(day))


def current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's current city and local time, for callers that don't need history.

    Uses a single pre-aggregated shuffle. Results are consistent with the user mart.
    """
    raw = RawLayer.in_folder(spark, folder)
    latest = trails.latest_message_per_user(
        trails.zoned_messages(raw.events(), ZoneIndex(raw.cities()), "timezone")
    )
    return latest.select(
        "user_id",
        col("city").alias("act_city"),
        local_time("datetime").alias("local_time"),
    )


def build_snapshots(
    events: DataFrame, zones: ZoneIndex, month_ends: DateRange = ALL_DAYS
) -> DataFrame:
    """Build a month-end snapshot of the user mart for each month that has events.

    Messages are shuffled once and reduced to stay fragments by the month of their partition date. Only the
    fragments are replicated for each later month end.
    """
    as_of_df = events.select(last_day("date").alias("as_of")).filter(
        month_ends.condition("as_of")
    )
    as_of_dates = as_of_df.agg(collect_set("as_of").cast("array<string>")).first()[0]
    messages = trails.zoned_messages(
        events.filter(DateRange(last=month_ends.last).condition()), zones, "timezone"
    )
    fragments = materialize(
        trails.build_stay_fragments(
            messages.withColumn("filed_by", last_day("date")), "filed_by"
        )
    )
    as_of_fragments = fragments.withColumn(
        "as_of", explode(lit(as_of_dates).cast("array<date>"))
    ).filter("filed_by <= as_of")
    keys = ("as_of", "user_id")
    return trails.build_user_profiles(
        trails.merge_stay_fragments(as_of_fragments, keys), keys
    )


def write_snapshots(
    raw: RawLayer, output: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Overwrite only the month-end partitions within `days`, and return all stored snapshots."""
    snapshots = build_snapshots(raw.events(), ZoneIndex(raw.cities()), days)
    overwrite_days(snapshots.hint("rebalance", "as_of"), output, "as_of", days)
    return read_with_schema_of(snapshots, output)


def user_mart_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write a point-in-time snapshot of the user mart for each month end.

    Writes one partition per `as_of` date. Events with a later partition date are excluded regardless of event time.
    """
    return write_snapshots(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "user_mart_snapshots")
    )
