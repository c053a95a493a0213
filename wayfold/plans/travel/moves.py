"""Reports built on consecutive positions: arrivals, flows between cities, mobility and impossible travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, sqrt

from wayfold.functions.geo import (
    haversine_km,
    is_located,
    latitude_sql,
    longitude_sql,
    unit_vector,
)
from wayfold.functions.times import month_start, seconds_between
from wayfold.operators import trails
from wayfold.operators.skew import KeySalter
from wayfold.operators.timeline import Timeline, apply_over_timelines
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

# A radius of gyration below this threshold is floating-point noise around a single point.
_NEGLIGIBLE_KM = 0.001
# Unit vectors whose mean is shorter than this cancel out, so their centroid is undefined.
_NEGLIGIBLE_LENGTH = 1e-15


def trail_with_coordinates(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return zoned messages with their coordinates and the previous message's city, time and coordinates."""
    return trails.with_previous_message(
        trails.zoned_messages(events, zones, "lat", "lon"),
        "city",
        "datetime",
        "lat",
        "lon",
    )


def arrivals(trail: DataFrame) -> DataFrame:
    """Return the first message of each stay, with the city and time of the user's previous message."""
    return (
        trail.filter("city IS DISTINCT FROM previous.city")
        .selectExpr(
            "*",
            "previous.city AS prev_city",
            "previous.datetime AS left_at",
            "datetime AS arrived_at",
        )
        .withColumn(
            "jump_km", haversine_km("previous.lat", "previous.lon", "lat", "lon")
        )
        .select(
            "event_id",
            "user_id",
            "date",
            "prev_city",
            "city",
            "left_at",
            "arrived_at",
            "jump_km",
        )
    )


def city_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List each user's transitions between cities.

    One row per stay. The columns derived from the previous stay are null for a user's first stay.
    """
    raw = RawLayer.in_folder(spark, folder)
    return arrivals(trail_with_coordinates(raw.events(), ZoneIndex(raw.cities())))


def monthly_flows(arrival_events: DataFrame) -> DataFrame:
    """Count moves per month, origin and destination, with their share of the origin's outflow and the net flow."""
    two_way_moves_sql = "sum(moves) OVER (PARTITION BY month, least(from_city, to_city), greatest(from_city, to_city))"
    return (
        arrival_events.filter("prev_city IS NOT NULL")
        .groupBy(
            month_start().alias("month"),
            expr("prev_city AS from_city"),
            expr("city AS to_city"),
        )
        .agg(expr("count(*) AS moves"), expr("count(DISTINCT user_id) AS users"))
        .selectExpr(
            "*",
            "moves / sum(moves) OVER (PARTITION BY month, from_city) AS share",
            f"2 * moves - {two_way_moves_sql} AS net_moves",
        )
    )


def city_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly origin-destination flows and net flows between cities.

    One row per month, origin and destination with at least one move.
    """
    return monthly_flows(city_changes(spark, folder))


def mobility_metrics(trail: DataFrame) -> DataFrame:
    """Compute each user's message count, city count, path length, radius of gyration and city entropy."""
    step_km = haversine_km("previous.lat", "previous.lon", "lat", "lon").alias(
        "step_km"
    )
    trail = materialize(
        trail.select("user_id", "event_id", "city", "lat", "lon", step_km)
    )
    per_city = (
        trail.withColumns(unit_vector())
        .groupBy("user_id", "city")
        .agg(
            expr("count(*) AS n"),
            *(expr(f"sum({name}) AS {name}") for name in ("step_km", "x", "y", "z")),
        )
    )
    per_user = materialize(
        per_city.groupBy("user_id").agg(
            expr("sum(n) AS messages"),
            expr("count(*) AS cities"),
            expr("coalesce(sum(step_km), 0) AS path_km"),
            expr(
                "if(count(*) = 1, 0, log2(sum(n)) - sum(n * log2(n)) / sum(n)) AS city_entropy"
            ),
            expr(
                f"hypot(hypot(sum(x), sum(y)), sum(z)) > {_NEGLIGIBLE_LENGTH} * sum(n) AS has_centre"
            ),
            expr(f"{latitude_sql('sum(x)', 'sum(y)', 'sum(z)')} AS centre_lat"),
            expr(f"{longitude_sql('sum(x)', 'sum(y)')} AS centre_lon"),
        )
    )
    gyration_radii = (
        KeySalter(trail, ["user_id"])
        .look_up(
            trail.select("user_id", "event_id", "lat", "lon"),
            per_user.filter("has_centre"),
        )
        .groupBy("user_id")
        .agg(
            sqrt(
                avg(haversine_km("lat", "lon", "centre_lat", "centre_lon") ** 2)
            ).alias("spread_km")
        )
    )
    return per_user.join(gyration_radii, "user_id", "left").selectExpr(
        "user_id",
        "messages",
        "cities",
        "path_km",
        f"if(spread_km < {_NEGLIGIBLE_KM}, 0, spread_km) AS gyration_km",
        "city_entropy",
    )


def user_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each user's mobility.

    One row per sender, with the distance travelled, radius of gyration and entropy of their messages across cities.
    """
    raw = RawLayer.in_folder(spark, folder)
    return mobility_metrics(
        trail_with_coordinates(raw.events(), ZoneIndex(raw.cities()))
    )


def detect_impossible_travel(
    events: DataFrame, min_km: float = 100.0, max_speed_kmh: float = 1000.0
) -> DataFrame:
    """Return events over `min_km` from the actor's previous one, with zero elapsed time or an excessive speed."""
    positions = (
        events.filter("actor IS NOT NULL AND datetime IS NOT NULL")
        .filter(is_located())
        .selectExpr("actor AS user_id", "datetime", "event_id", "lat", "lon")
    )

    def with_previous_position(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_previous(
            df.distinct(), "struct(datetime, event_id, lat, lon)"
        )

    return (
        apply_over_timelines(
            positions, ["user_id"], ["datetime", "event_id"], with_previous_position
        )
        .select(
            "event_id",
            "user_id",
            expr("previous.event_id AS prev_event_id"),
            haversine_km("previous.lat", "previous.lon", "lat", "lon").alias(
                "distance_km"
            ),
            seconds_between("previous.datetime", "datetime")
            .cast("double")
            .alias("seconds"),
        )
        .selectExpr("*", "try_divide(distance_km * 3600, seconds) AS speed_kmh")
        .filter(
            f"distance_km > {min_km} AND (seconds = 0 OR speed_kmh > {max_speed_kmh})"
        )
    )


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Detect movement faster than air travel, which indicates bad coordinates or a shared account.

    One row per event that is over 100 km from its user's previous one, at over 1,000 km/h.
    """
    return detect_impossible_travel(RawLayer.in_folder(spark, folder).events())
