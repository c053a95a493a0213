"""Reports on the directory of suburbs and venues, which is too large to cross join with events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wayfold.functions.geo import haversine_km, is_located
from wayfold.functions.planning import evaluate_once
from wayfold.functions.times import local_time
from wayfold.operators.nearest import with_nearest_sites
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

_NIGHT = "hour(clock) >= 20 OR hour(clock) <= 5"
_WORKING_HOURS = "hour(clock) BETWEEN 9 AND 16 AND weekday(clock) < 5"


def with_nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Return geolocated points with the nearest `place_id` and its distance `place_km`, with no distance limit."""
    matched = with_nearest_sites(points.filter(is_located()), places, "place_id")
    return matched.selectExpr(
        *points.columns,
        "nearest[0].site_id AS place_id",
        "nearest[0].distance_km AS place_km",
    )


def events_with_nearest_place(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return deduplicated geolocated events with the nearest place's id, name and distance."""
    matched = with_nearest_place(
        events.select("event_id", "lat", "lon").distinct(), places
    )
    enriched = matched.join(places.select("place_id", "place"), "place_id", "left")
    return enriched.selectExpr(
        "event_id", "place_id", "place", "place_km AS distance_km"
    )


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Label events with the nearest suburb or venue.

    Returns one row per geolocated event. The search has no radius limit and is exact for a directory of any size.
    """
    raw = RawLayer.in_folder(spark, folder)
    return events_with_nearest_place(raw.events(), raw.places())


def usual_places(events: DataFrame, zones: ZoneIndex, places: DataFrame) -> DataFrame:
    """Return each user's most visited place at night and during working hours, by distinct local days."""
    valid_events = events.filter("actor IS NOT NULL AND datetime IS NOT NULL").select(
        "actor", "datetime", "lat", "lon"
    )
    visit_type = f"CASE WHEN {_NIGHT} THEN 'home' WHEN {_WORKING_HOURS} THEN 'work' END"
    visits = (
        zones.assign(valid_events)
        .withColumn("clock", evaluate_once(local_time("datetime")))
        .selectExpr(
            "actor AS user_id",
            f"{visit_type} AS occasion",
            "CAST(clock AS DATE) AS day",
            "lat",
            "lon",
        )
        .filter("occasion IS NOT NULL")
        .distinct()
    )
    top_place_template = (
        "min(struct(-days, place_id, days)) FILTER (WHERE occasion = '{0}') AS {0}"
    )
    return (
        with_nearest_place(visits, places)
        .groupBy("user_id", "occasion", "place_id")
        .agg(expr("count(DISTINCT day) AS days"))
        .groupBy("user_id")
        .agg(
            expr(top_place_template.format("home")),
            expr(top_place_template.format("work")),
        )
        .selectExpr(
            "user_id",
            "home.place_id AS home_place_id",
            "coalesce(home.days, 0) AS home_days",
            "work.place_id AS work_place_id",
            "coalesce(work.days, 0) AS work_days",
        )
    )


def home_and_work_places(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each user's home and workplace from event locations and local time of day.

    Returns one row per user with an event at night or during weekday working hours. Either place may be null.
    """
    raw = RawLayer.in_folder(spark, folder)
    return usual_places(raw.events(), ZoneIndex(raw.cities()), raw.places())


def coverage_gaps(
    events: DataFrame,
    zones: ZoneIndex,
    places: DataFrame,
    city_km: float = 50.0,
    place_km: float = 10.0,
) -> DataFrame:
    """Aggregate events more than `city_km` from every city by their nearest place within `place_km`."""
    zoned = zones.assign(events.select("event_id", "actor", "lat", "lon"))
    distances = zoned.select(
        "event_id",
        "actor",
        "lat",
        "lon",
        evaluate_once(col("distance_km")).alias("city_km"),
    )
    return (
        with_nearest_place(distances.filter(f"city_km > {city_km}").distinct(), places)
        .filter(f"place_km <= {place_km}")
        .groupBy("place_id")
        .agg(
            expr("count(*) AS events"),
            expr("count(DISTINCT actor) AS users"),
            expr("avg(city_km) AS mean_city_km"),
        )
        .join(places.select("place_id", "place"), "place_id", "left")
        .select("place_id", "place", "events", "users", "mean_city_km")
    )


def directory_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest additions to the city directory: active places that are far from every listed city.

    Returns one row per place within 10 km of events that are over 50 km from any city.
    """
    raw = RawLayer.in_folder(spark, folder)
    return coverage_gaps(raw.events(), ZoneIndex(raw.cities()), raw.places())


def commute_stats(
    user_places: DataFrame, zones: ZoneIndex, places: DataFrame
) -> DataFrame:
    """Aggregate commute counts and mean distance by home zone, for users with both places in `usual_places`."""
    sites = materialize(
        zones.assign(places).selectExpr("place_id", "struct(zone_id, lat, lon) AS site")
    )
    return (
        user_places.join(sites.toDF("home_place_id", "home"), "home_place_id")
        .join(sites.toDF("work_place_id", "work"), "work_place_id")
        .withColumn("km", haversine_km("home.lat", "home.lon", "work.lat", "work.lon"))
        .groupBy("home.zone_id")
        .agg(
            expr("count(*) AS users"),
            expr("count_if(home_place_id != work_place_id) AS commuters"),
            expr("count_if(home.zone_id != work.zone_id) AS leaving_zone"),
            expr(
                "avg(km) FILTER (WHERE home_place_id != work_place_id) AS mean_commute_km"
            ),
        )
    )


def zone_commutes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each zone's residents commute, and how many of them work in another zone."""
    raw = RawLayer.in_folder(spark, folder)
    zones = ZoneIndex(raw.cities())
    return commute_stats(
        usual_places(raw.events(), zones, raw.places()), zones, raw.places()
    )
