"""User proximity: neighbours by last known position, and co-location across the full event history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from wayfold.functions.geo import is_located
from wayfold.functions.times import interval_sql, time_slot
from wayfold.operators import social
from wayfold.operators.nearest import with_nearest_sites
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.social import FRIEND_RADIUS_KM, POSITION_COLUMNS
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

COVERAGE_RADII_KM = (1, 2, 5, 10, 25, 50)


def near_pairs(
    spark: SparkSession, folder: str, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Find all user pairs whose last known positions are within `radius_km` of each other.

    Returns one row per pair with its distance, regardless of subscriptions and contacts.
    """
    return social.nearby_pairs(
        social.last_positions(RawLayer.in_folder(spark, folder).events()), radius_km
    )


def find_nearest_users(positions: DataFrame, count: int = 5) -> DataFrame:
    """Return each user's `count` nearest neighbours, ranked by distance and then by id."""
    users = materialize(positions.select(*POSITION_COLUMNS))
    neighbours = (
        f"slice(filter(nearest, other -> other.site_id != user_id), 1, {count})"
    )
    return (
        with_nearest_sites(users, users, "user_id", count + 1)
        .selectExpr("user_id", f"posexplode({neighbours}) AS (place, other)")
        .selectExpr(
            "user_id",
            "place + 1 AS rank",
            "other.site_id AS neighbour_id",
            "other.distance_km",
        )
    )


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's five nearest neighbours, with no distance limit.

    Returns one row per user and `rank`. Ties are broken by the smaller id.
    """
    return find_nearest_users(
        social.last_positions(RawLayer.in_folder(spark, folder).events())
    )


def neighbour_coverage(
    positions: DataFrame, zones: ZoneIndex, radii_km: Sequence[int] = COVERAGE_RADII_KM
) -> DataFrame:
    """Count users with a neighbour in range per zone and radius. One nearest-neighbour search covers all radii."""
    users = materialize(zones.assign(positions).select(*POSITION_COLUMNS, "zone_id"))
    nearest_distances = find_nearest_users(users, count=1).select(
        "user_id", "distance_km"
    )
    return (
        users.join(nearest_distances, "user_id", "left")
        .withColumn("radius_km", explode(lit(list(radii_km))))
        .groupBy("zone_id", "radius_km")
        .agg(
            expr("count(*) AS users"),
            expr("count_if(distance_km <= radius_km) AS with_neighbour"),
        )
        .selectExpr("*", "with_neighbour / users AS share")
    )


def radius_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per zone with a neighbour within radii of 1 to 50 km, to help tune the recommendation radius."""
    raw = RawLayer.in_folder(spark, folder)
    return neighbour_coverage(
        social.last_positions(raw.events()), ZoneIndex(raw.cities())
    )


def find_encounters(
    events: DataFrame,
    radius_km: float = FRIEND_RADIUS_KM,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return user pairs with events close in space and time, with their day count, time range and minimum distance.

    Each event is joined forward in time to other users' visits. A visit merges a user's events at one location
    within a time slot no longer than `max_gap`, so its first and last timestamps determine exactly whether any of
    them is in range. Duplicate rows don't affect the result, so deduplication is skipped to avoid a shuffle.
    """
    positions = materialize(
        events.filter("actor IS NOT NULL AND datetime IS NOT NULL")
        .filter(is_located())
        .select(
            "actor",
            "datetime",
            "lat",
            "lon",
            time_slot("datetime", max_gap).alias("slot"),
        )
    )
    visits = positions.groupBy("actor", "lat", "lon", "slot").agg(
        expr("min(datetime) AS began"), expr("max(datetime) AS ended")
    )
    encounters = join_within_radius(
        positions,
        materialize(visits),
        radius_km,
        different="actor",
        slots_apart=(0, 1),
        where=f"b.ended >= a.datetime AND b.began - a.datetime <= {interval_sql(max_gap)}",
    )
    pair_keys = expr("least(a.actor, b.actor) AS user_left"), expr(
        "greatest(a.actor, b.actor) AS user_right"
    )
    return encounters.groupBy(*pair_keys).agg(
        expr("count(DISTINCT CAST(a.datetime AS DATE)) AS days"),
        expr("min(a.datetime) AS first_at"),
        expr("max(a.datetime) AS last_at"),
        expr("min(distance_km) AS min_distance_km"),
    )


def colocation_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with events within 1 km and 30 minutes of each other.

    Returns one row per pair with the distinct day count, first and last encounter times, and minimum distance.
    """
    return find_encounters(RawLayer.in_folder(spark, folder).events())
