"""Zone activity over time: hourly profiles, rolling active users and activity spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wayfold.functions.times import local_time
from wayfold.operators import activity
from wayfold.operators.totals import count_daily_active_spans
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer


def local_hour_profile(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count events, messages and users per zone, local weekday (Monday is 1) and local hour."""
    timestamped_events = activity.located_activity(events).filter(
        "datetime IS NOT NULL"
    )
    distinct_events = timestamped_events.select(
        "event_id", "actor", "datetime", "lat", "lon", "is_msg"
    ).distinct()
    return (
        zones.assign(distinct_events)
        .withColumn("clock", local_time("datetime"))
        .selectExpr(
            "zone_id",
            "weekday(clock) + 1 AS weekday",
            "hour(clock) AS hour",
            "actor",
            "is_msg",
        )
        .groupBy("zone_id", "weekday", "hour")
        .agg(
            expr("count(*) AS events"),
            expr("sum(is_msg) AS messages"),
            expr("count(DISTINCT actor) AS users"),
        )
        .selectExpr("*", "events / sum(events) OVER (PARTITION BY zone_id) AS share")
    )


def zone_local_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report each zone's activity by local weekday and hour.

    One row per zone, weekday and hour with at least one event.
    """
    raw = RawLayer.in_folder(spark, folder)
    return local_hour_profile(raw.events(), ZoneIndex(raw.cities()))


def rolling_active_users(
    events: DataFrame, zones: ZoneIndex, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct user counts per zone and day for each trailing window in `window_days`.

    Each visit stays active until the window expires or the user next visits the zone. A user's spans in a zone
    never overlap, so the distinct counts reduce to sums.
    """
    visits = activity.zone_days(events, zones).distinct()
    spans = visits.selectExpr(
        "zone_id",
        "date",
        "lead(date) OVER (PARTITION BY zone_id, actor ORDER BY date) AS next_visit",
    ).selectExpr(
        "zone_id",
        "date",
        *(f"least(next_visit, date + {days}) AS users_{days}d" for days in window_days),
    )
    return count_daily_active_spans(
        spans, "zone_id", last_day=events.agg(F.max("date")).scalar()
    )


def zone_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Report each zone's exact 1-day, 7-day and 28-day active user counts.

    One row per zone and day of the event log with at least one active user in the trailing 28 days.
    """
    raw = RawLayer.in_folder(spark, folder)
    return rolling_active_users(raw.events(), ZoneIndex(raw.cities()))


def detect_activity_spikes(
    events: DataFrame,
    zones: ZoneIndex,
    weeks: int = 4,
    factor: float = 2.0,
    min_users: int = 5,
) -> DataFrame:
    """Return the days when a zone's users reach `factor` times the same-weekday mean of the previous `weeks` weeks."""
    lookback_frame = f"RANGE BETWEEN {7 * weeks} PRECEDING AND 1 PRECEDING"
    baseline_window = (
        f"PARTITION BY zone_id, weekday(date) ORDER BY unix_date(date) {lookback_frame}"
    )
    return (
        activity.daily_active_users(events, zones)
        .selectExpr(
            "*",
            f"coalesce(sum(users) OVER ({baseline_window}), 0) / {weeks} AS baseline",
        )
        .withColumn("first_day", events.agg(F.min("date")).scalar())
        .filter(
            f"datediff(date, first_day) >= {7 * weeks} AND users >= greatest({min_users}, {factor} * baseline)"
        )
        .selectExpr(
            "zone_id",
            "date",
            "users",
            "baseline",
            "try_divide(users, baseline) AS ratio",
        )
    )


def zone_activity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each zone's daily active users, such as during a festival.

    A spike requires at least five users and at least twice the same-weekday mean of the previous four weeks.
    """
    raw = RawLayer.in_folder(spark, folder)
    return detect_activity_spikes(raw.events(), ZoneIndex(raw.cities()))
