"""Views of the event log, and its data quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wayfold.functions.geo import is_located
from wayfold.functions.kinds import kind_flags
from wayfold.functions.times import month_start, week_start
from wayfold.sources.raw import RawLayer

_RECORD_FIELDS = (
    "message_id",
    "message_from",
    "message_to",
    "message_ts",
    "datetime",
    "reaction_from",
    "subscription_user",
    "subscription_channel",
)


def normalize_events(events: DataFrame) -> DataFrame:
    """Return one row per event with its month, week, actor and kind flags. Invalid coordinates are set to null."""
    deduplicated = events.select(
        "event_id", "date", "lat", "lon", *_RECORD_FIELDS, "actor"
    ).dropDuplicates(["event_id"])
    return deduplicated.select(
        "event_id",
        "date",
        month_start().alias("month"),
        week_start().alias("week"),
        *(when(is_located(), col(name)).alias(name) for name in ("lat", "lon")),
        *_RECORD_FIELDS,
        "actor",
    ).withColumns(kind_flags())


def events_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten and deduplicate the event log for ad-hoc analysis.

    One row per event, with its actor, kind flags, week and month.
    """
    return normalize_events(RawLayer.in_folder(spark, folder).events())


def daily_quality_counts(events: DataFrame) -> DataFrame:
    """Return daily counts of distinct events, duplicate rows, and events with each data quality issue."""
    issue_conditions = {
        "no_position": expr("lat IS NULL AND lon IS NULL"),
        "half_position": expr("(lat IS NULL) != (lon IS NULL)"),
        "bad_position": expr("lat IS NOT NULL AND lon IS NOT NULL") & ~is_located(),
        "zero_position": expr("lat = 0 AND lon = 0"),
        "no_actor": expr("actor IS NULL"),
        "mixed_kind": expr("is_msg + is_react + is_sub > 1"),
        "no_time": expr("datetime IS NULL"),
        "filed_late": expr("CAST(datetime AS DATE) < date"),
        "clock_ahead": expr("CAST(datetime AS DATE) > date"),
    }
    # Pack the issues into a bitmask to keep rows narrow in the deduplication shuffle.
    bitmask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(issue_conditions.values())
    )
    return (
        events.withColumns(kind_flags())
        .groupBy("date", "event_id", bitmask.alias("faults"))
        .count()
        .groupBy("date")
        .agg(
            expr("count(*) AS events"),
            expr("sum(count - 1) AS repeats"),
            *(
                expr(f"sum(getbit(faults, {bit})) AS {name}")
                for bit, name in enumerate(issue_conditions)
            ),
        )
    )


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the event log for missing coordinates, missing users and inconsistent timestamps.

    One row per day. An event with several issues is counted under each of them.
    """
    return daily_quality_counts(RawLayer.in_folder(spark, folder).events())
