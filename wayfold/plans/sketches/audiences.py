"""Approximate distinct user counts: active users per zone and period, zone overlap, and channel reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from wayfold.functions.geo import haversine_km
from wayfold.functions.times import month_start, week_start
from wayfold.operators import activity, social
from wayfold.operators.ranking import with_global_index
from wayfold.operators.skew import repartition_by_keys
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.events import ALL_DAYS, DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import read_with_schema_of, overwrite_days
from wayfold.sources.workspace import materialize, new_work_folder

# Sketches hold at most 2^14 entries, for a standard error of about 0.8%.
_LG_NOMINAL_ENTRIES = 14


def write_daily_sketches(
    raw: RawLayer, output: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Write a HyperLogLog sketch of users per zone and day in the date range, and return all stored sketches."""
    sketches = (
        activity.zone_days(raw.events(days), ZoneIndex(raw.cities()))
        .groupBy("zone_id", "date")
        .agg(hll_sketch_agg("actor", _LG_NOMINAL_ENTRIES).alias("sketch"))
    )
    overwrite_days(repartition_by_keys(sketches, "date"), output, "date", days)
    return read_with_schema_of(sketches, output)


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into active user estimates per day, week and month."""
    period_starts = {"day": col("date"), "week": week_start(), "month": month_start()}
    return (
        sketches.withColumns(period_starts)
        .unpivot(["zone_id", "sketch"], list(period_starts), "period", "period_start")
        .groupBy("zone_id", "period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def approx_zone_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users per zone without rescanning the event log.

    One sketch is stored per zone and day, then rolled up to all three periods.
    """
    sketches = write_daily_sketches(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "zone_user_sketches")
    )
    return active_users_by_period(sketches)


def estimate_zone_overlaps(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the distance between centres and the estimated shared user count for each pair of zones with users.

    The output is inherently quadratic in the number of zones. The self-join uses only one theta sketch per zone, so
    its cost depends on the size of the directory rather than on event volume.
    """
    sketches = (
        activity.zone_days(events, zones)
        .groupBy("zone_id")
        .agg(theta_sketch_agg("actor", _LG_NOMINAL_ENTRIES).alias("sketch"))
        .join(zones.cities.select("zone_id", "lat", "lon"), "zone_id")
    )
    left = with_global_index(sketches, ["zone_id"]).selectExpr(
        "position", "struct(zone_id, lat, lon, sketch) AS a"
    )
    right = left.filter("position > 0").selectExpr(
        "explode(sequence(0, position - 1)) AS position", "a AS b"
    )
    return left.join(right, "position").select(
        expr("a.zone_id AS zone_a"),
        expr("b.zone_id AS zone_b"),
        haversine_km("a.lat", "a.lon", "b.lat", "b.lon").alias("centre_km"),
        theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch")).alias(
            "shared_users"
        ),
    )


def approx_zone_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users shared by each pair of zones.

    Returns one row per pair of zones with users, including the distance between their centres.
    """
    raw = RawLayer.in_folder(spark, folder)
    return estimate_zone_overlaps(raw.events(), ZoneIndex(raw.cities()))


def estimate_channel_reach(events: DataFrame) -> DataFrame:
    """Return each channel's subscriber count and the estimated distinct count of subscribers and their contacts.

    Each user's contacts are sketched once, so an account with millions of contacts adds only a few kilobytes to
    each of its channels.
    """
    subscriptions = materialize(social.subscriptions(events))
    contact_sketches = (
        social.symmetrize_pairs(social.contacts(events))
        .union(subscriptions.selectExpr("user_id", "user_id AS contact_id"))
        .groupBy("user_id")
        .agg(hll_sketch_agg("contact_id", _LG_NOMINAL_ENTRIES).alias("circle"))
    )
    return (
        subscriptions.join(materialize(contact_sketches), "user_id")
        .groupBy("channel_id")
        .agg(
            expr("count(*) AS subscribers"),
            expr(
                "greatest(count(*), hll_sketch_estimate(hll_union_agg(circle))) AS reach"
            ),
        )
    )


def approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's potential reach through its subscribers' contacts.

    Returns one row per channel. `reach` counts distinct users across its subscribers and all their contacts.
    """
    return estimate_channel_reach(RawLayer.in_folder(spark, folder).events())
