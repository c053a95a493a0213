"""The recommendation mart: users who share a channel, have never exchanged messages and were last seen nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wayfold.operators import social
from wayfold.operators.social import FRIEND_RADIUS_KM
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.events import ALL_DAYS, DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import overwrite_table
from wayfold.sources.workspace import new_work_folder


def build_recommendations(
    events: DataFrame, zones: ZoneIndex, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Return one row per recommended pair, with the zone and local time of the user with the smaller ID."""
    positions = social.last_positions(events)
    subscriptions = social.subscriptions(events)
    return social.recommendations(
        positions, subscriptions, social.contacts(events), zones, radius_km
    )


def write_recommendations(
    raw: RawLayer,
    output: str,
    days: DateRange = ALL_DAYS,
    radius_km: float = FRIEND_RADIUS_KM,
    zones: ZoneIndex | None = None,
) -> DataFrame:
    """Overwrite and return the stored recommendations, with the processing timestamp in `processed_dttm`."""
    pairs = build_recommendations(
        raw.events(days), zones or ZoneIndex(raw.cities()), radius_km
    )
    processed_at = current_timestamp().alias("processed_dttm")
    return overwrite_table(
        pairs.select("user_left", "user_right", processed_at, "zone_id", "local_time"),
        output,
    )


def friend_recommendations(
    spark: SparkSession, folder: str, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Write pairs of users who share a channel, have no prior contact and were last seen near each other.

    Returns one row per pair, without the stored processing timestamp.
    """
    raw = RawLayer.in_folder(spark, folder).with_frozen_cities()
    stored = write_recommendations(
        raw, new_work_folder(spark, "friend_recommendations"), radius_km=radius_km
    )
    return stored.drop("processed_dttm")
