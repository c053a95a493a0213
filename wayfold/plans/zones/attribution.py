"""Zone attribution for located events, users' first and last positions, and events without coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.functions.geo import is_located
from wayfold.functions.times import local_time, month_start, seconds_between, week_start
from wayfold.operators import activity, social
from wayfold.operators.timeline import Timeline, apply_over_timelines
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer


def zoned_events(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return deduplicated located events with their zone, city, distance, time zone and local time."""
    distinct_events = (
        events.filter(is_located())
        .select("event_id", "datetime", "lat", "lon")
        .distinct()
    )
    return zones.assign(distinct_events).select(
        "event_id",
        "zone_id",
        "city",
        "distance_km",
        "timezone",
        local_time("datetime").alias("local_time"),
    )


def nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich events with the nearest city and its local time.

    One row per located event, with no limit on the distance to the city.
    """
    raw = RawLayer.in_folder(spark, folder)
    return zoned_events(raw.events(), ZoneIndex(raw.cities()))


def first_zones(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return `user_id, event_id, first_date, zone_id` for each user's first located event."""
    first_events = activity.first_events(
        activity.located_activity(events).filter("actor IS NOT NULL")
    )
    return zones.assign(first_events).selectExpr(
        "actor AS user_id", "event_id", "date AS first_date", "zone_id"
    )


def first_events_and_registrations(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Join `first_zones` with each user's registration date and add the days between them.

    This is a full outer join, so either side may be null.
    """
    registrations = (
        events.filter("registration_user IS NOT NULL")
        .groupBy(expr("registration_user AS user_id"))
        .agg(expr("min(date) AS registered_on"))
    )
    joined = first_zones(events, zones).join(registrations, "user_id", "full")
    return joined.selectExpr(
        "*", "datediff(first_date, registered_on) AS days_to_first"
    )


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Report where and when each user was first seen, and the days since registration.

    One row per user with a located event. `days_to_first` is null if the user has no registration event.
    """
    raw = RawLayer.in_folder(spark, folder)
    return first_events_and_registrations(raw.events(), ZoneIndex(raw.cities())).filter(
        "first_date IS NOT NULL"
    )


def weekly_registrations(first_events: DataFrame) -> DataFrame:
    """Count first-seen and registered users per week and zone from the output of `first_events_and_registrations`.

    A registration is attributed to the week it occurred and the zone where the user was first seen (null if none).
    """
    unpivot_sql = "stack(2, first_date, 1, 0, registered_on, 0, 1) AS (date, first_seen, registered)"
    unpivoted = first_events.selectExpr("zone_id", unpivot_sql).filter(
        "date IS NOT NULL"
    )
    return sum_by_key(
        [
            unpivoted.withColumns({"month": month_start(), "week": week_start()}).drop(
                "date"
            )
        ],
        activity.ZONE_WEEK_KEYS,
    )


def zone_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each zone's weekly counts of first-seen users and logged registrations."""
    raw = RawLayer.in_folder(spark, folder)
    return weekly_registrations(
        first_events_and_registrations(raw.events(), ZoneIndex(raw.cities()))
    )


def last_zones(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return `user_id, event_id, lat, lon, ts, zone_id` for each user's last known position."""
    return zones.assign(social.last_positions(events)).select(
        "user_id", "event_id", "lat", "lon", "ts", "zone_id"
    )


def last_location(spark: SparkSession, folder: str) -> DataFrame:
    """Report each user's last known location, as used for recommendations.

    A user is excluded if their latest message with a latitude has invalid coordinates.
    """
    raw = RawLayer.in_folder(spark, folder)
    return last_zones(raw.events(), ZoneIndex(raw.cities()))


def with_last_known_zone(
    lookups: DataFrame, events: DataFrame, zones: ZoneIndex
) -> DataFrame:
    """As-of join each row of `lookups` to the user's latest located message at or before its timestamp.

    `lookups` must contain `user_id, datetime, event_id`, and its rows are deduplicated. The message's
    `datetime, event_id, zone_id` are added as the `previous` struct, which is null for rows with a null timestamp.
    """
    messages = events.filter(
        "message_from IS NOT NULL AND datetime IS NOT NULL"
    ).selectExpr("message_from AS user_id", "datetime", "event_id", "lat", "lon")
    zoned_messages = zones.assign(messages).selectExpr(
        "user_id", "datetime", "false AS asking", "event_id", "zone_id"
    )
    combined = zoned_messages.unionByName(
        lookups.selectExpr("*", "true AS asking"), allowMissingColumns=True
    )

    def forward_fill_zone(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_previous(
            df.distinct(), "if(asking, NULL, struct(datetime, event_id, zone_id))"
        )

    # Messages sort before lookup rows with the same timestamp, which makes the as-of join inclusive.
    order_by = ["datetime", "asking", "event_id"]
    filled = apply_over_timelines(
        combined.filter("datetime IS NOT NULL"),
        ["user_id"],
        order_by,
        forward_fill_zone,
    )
    null_time_lookups = lookups.filter("datetime IS NULL").distinct()
    return (
        filled.filter("asking")
        .select(*lookups.columns, "previous")
        .unionByName(null_time_lookups, allowMissingColumns=True)
    )


def infer_event_zones(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the zone and age of the actor's last located message for each event with an actor but no position."""
    unlocated = events.filter("actor IS NOT NULL").filter(
        ~is_located().eqNullSafe(True)
    )
    lookups = unlocated.selectExpr("event_id", "actor AS user_id", "datetime")
    return with_last_known_zone(lookups, events, zones).select(
        "event_id",
        "user_id",
        expr("previous.event_id AS source_event_id"),
        "previous.zone_id",
        seconds_between("previous.datetime", "datetime")
        .cast("bigint")
        .alias("age_seconds"),
    )


def locate_unlocated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the zone of events without coordinates from the user's last located message.

    One row per unlocated event with an actor. `age_seconds` is the time elapsed since that message.
    """
    raw = RawLayer.in_folder(spark, folder)
    return infer_event_zones(raw.events(), ZoneIndex(raw.cities()))


def message_flows(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count direct messages by month, sender's zone and recipient's last known zone at send time."""
    direct_messages = events.filter(
        "message_from != message_to AND datetime IS NOT NULL"
    ).selectExpr(
        "event_id",
        "message_from AS sender",
        "message_to AS user_id",
        "date",
        "datetime",
        "lat",
        "lon",
    )
    lookups = zones.assign(direct_messages).selectExpr(
        "event_id", "sender", "user_id", "date", "datetime", "zone_id AS from_zone"
    )
    return (
        with_last_known_zone(lookups, events, zones)
        .filter("previous IS NOT NULL")
        .groupBy(
            month_start().alias("month"),
            "from_zone",
            expr("previous.zone_id AS to_zone"),
        )
        .agg(
            expr("count(*) AS messages"),
            expr("count(DISTINCT sender, user_id) AS user_pairs"),
        )
    )


def zone_message_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Report direct message volumes between zones.

    One row per month and ordered pair of zones. Recipients are attributed to their last known zone at send time.
    """
    raw = RawLayer.in_folder(spark, folder)
    return message_flows(raw.events(), ZoneIndex(raw.cities()))
