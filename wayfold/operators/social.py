"""Derive subscriptions, contacts, last known positions and friend recommendations from events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfold.functions.geo import haversine_km, is_located
from wayfold.functions.times import local_time
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.ranking import last_per_group
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.workspace import materialize

FRIEND_RADIUS_KM = 1.0

# An unordered user pair, normalized so that `user_left` is the smaller id.
PAIR_COLUMNS = ["user_left", "user_right"]
POSITION_COLUMNS = ["user_id", "lat", "lon"]


def subscription_events(events: DataFrame) -> DataFrame:
    """Return `user_id, channel_id, event_id, date` for events with a non-null subscriber and channel."""
    return events.filter(
        "subscription_user IS NOT NULL AND subscription_channel IS NOT NULL"
    ).selectExpr(
        "subscription_user AS user_id",
        "subscription_channel AS channel_id",
        "event_id",
        "date",
    )


def subscriptions(events: DataFrame) -> DataFrame:
    """Return distinct `user_id, channel_id` pairs. Subscriptions never expire."""
    return subscription_events(events).select("user_id", "channel_id").distinct()


def direct_messages(events: DataFrame) -> DataFrame:
    """Return messages between two different users as the pair columns plus `sender, recipient, event_id, date`."""
    return events.filter("message_from != message_to").selectExpr(
        "least(message_from, message_to) AS user_left",
        "greatest(message_from, message_to) AS user_right",
        "message_from AS sender",
        "message_to AS recipient",
        "event_id",
        "date",
    )


def contacts(events: DataFrame) -> DataFrame:
    """Return distinct user pairs with at least one message in either direction."""
    return direct_messages(events).select(*PAIR_COLUMNS).distinct()


def mutual_contacts(events: DataFrame) -> DataFrame:
    """Return distinct user pairs with messages in both directions."""
    pairs = (
        direct_messages(events)
        .groupBy(*PAIR_COLUMNS)
        .agg(expr("min(sender) != max(sender) AS mutual"))
    )
    return pairs.filter("mutual").select(*PAIR_COLUMNS)


def contact_counts(events: DataFrame) -> DataFrame:
    """Return contact pairs with `sent_by_left, sent_by_right, mutual, first_date, last_date`."""
    return (
        direct_messages(events)
        .selectExpr(
            *PAIR_COLUMNS, "sender = user_left AS rightward", "event_id", "date"
        )
        .distinct()
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("count_if(rightward) AS sent_by_left"),
            expr("count_if(NOT rightward) AS sent_by_right"),
            expr("any(rightward) AND any(NOT rightward) AS mutual"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )


def symmetrize_pairs(
    pairs: DataFrame, src_col: str = "user_id", dst_col: str = "contact_id"
) -> DataFrame:
    """Emit the pair in the first two columns in both directions, preserving the remaining columns."""
    left, right, *extra_cols = pairs.columns
    both_directions = f"inline(array(({left} AS {src_col}, {right} AS {dst_col}), ({right} AS {src_col}, {left} AS {dst_col})))"
    return pairs.selectExpr(both_directions, *extra_cols)


def user_positions(events: DataFrame) -> DataFrame:
    """Return `user_id, date, ts, event_id, lat, lon` for messages with a non-null latitude, valid or not."""
    return events.filter("message_from IS NOT NULL AND lat IS NOT NULL").selectExpr(
        "message_from AS user_id", "date", "message_ts AS ts", "event_id", "lat", "lon"
    )


def latest_positions(positions: DataFrame) -> DataFrame:
    """Return the latest position record for each user."""
    return last_per_group(positions, ["user_id"], ["date", "ts", "event_id"])


def last_positions(events: DataFrame) -> DataFrame:
    """Return each user's latest position if its coordinates are valid, with no fallback to an older one."""
    return latest_positions(user_positions(events)).filter(is_located())


def nearby_pairs(
    positions: DataFrame, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Return user pairs within the radius, with `distance_km`."""
    users = materialize(positions.select(*POSITION_COLUMNS))
    pairs = join_within_radius(users, users, radius_km, where="a.user_id < b.user_id")
    return pairs.selectExpr(
        "a.user_id AS user_left", "b.user_id AS user_right", "distance_km"
    )


def with_distance(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `distance_km` between each pair's users, or null if either has no position.

    `positions` should be materialized. Its extra columns are passed through for the left user.
    """
    left = positions.withColumnsRenamed(
        {"user_id": "user_left", "lat": "left_lat", "lon": "left_lon"}
    )
    right = positions.select(*POSITION_COLUMNS).toDF(
        "user_right", "right_lat", "right_lon"
    )
    coordinates = ("left_lat", "left_lon", "right_lat", "right_lon")
    joined = pairs.join(left, "user_left", "left").join(right, "user_right", "left")
    return joined.withColumn("distance_km", haversine_km(*coordinates)).drop(
        *coordinates
    )


def nearby_co_subscribers(
    positions: DataFrame,
    user_channels: DataFrame,
    radius_km: float = FRIEND_RADIUS_KM,
    extra_cols: Sequence[str] = (),
    involving: str = "true",
) -> DataFrame:
    """Return user pairs within the radius who subscribe to a common channel.

    Outputs the pair columns, `distance_km`, the left user's `extra_cols` and `shared_channels`. The join key
    includes both channel and grid cell, so neither a large channel nor a dense location alone causes a row explosion.
    `involving` is a SQL predicate on `positions` that at least one user in each pair must satisfy.
    """
    flagged_positions = positions.selectExpr(
        *POSITION_COLUMNS, *extra_cols, f"{involving} AS involved"
    )
    subscribers = materialize(user_channels.join(flagged_positions, "user_id"))
    dedup_condition = "a.user_id < b.user_id OR NOT b.involved"
    probes = subscribers if involving == "true" else subscribers.filter("involved")
    return (
        join_within_radius(
            probes, subscribers, radius_km, same=["channel_id"], where=dedup_condition
        )
        .selectExpr(
            "least(a.user_id, b.user_id) AS user_left",
            "greatest(a.user_id, b.user_id) AS user_right",
            "distance_km",
            *(
                f"if(a.user_id < b.user_id, a.{name}, b.{name}) AS {name}"
                for name in extra_cols
            ),
        )
        # Partition by the pair alone so this aggregation and a later join with contacts share one shuffle.
        .repartition(*PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS, "distance_km", *extra_cols)
        .agg(expr("count(*) AS shared_channels"))
    )


def friend_candidates(
    events: DataFrame, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Return the `nearby_co_subscribers` in an event log who have never messaged each other."""
    candidates = nearby_co_subscribers(
        last_positions(events), subscriptions(events), radius_km
    )
    return candidates.join(contacts(events), PAIR_COLUMNS, "left_anti")


def recommendations(
    positions: DataFrame,
    user_channels: DataFrame,
    existing_contacts: DataFrame,
    zones: ZoneIndex,
    radius_km: float = FRIEND_RADIUS_KM,
    involving: str = "true",
) -> DataFrame:
    """Return `nearby_co_subscribers` who aren't already contacts, with the left user's `zone_id` and `local_time`.

    Both columns are computed once per user rather than per pair. Local time uses the `short_timezone` mapping.
    """
    localized = zones.assign(positions).withColumn(
        "local_time", local_time("ts", "short_timezone")
    )
    candidates = nearby_co_subscribers(
        localized, user_channels, radius_km, ["zone_id", "local_time"], involving
    )
    return candidates.join(existing_contacts, PAIR_COLUMNS, "left_anti").select(
        *PAIR_COLUMNS, "zone_id", "local_time"
    )
