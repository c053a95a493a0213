"""Ranking and evaluation of friend recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from wayfold.operators import social
from wayfold.operators.overlap import with_shared_count
from wayfold.operators.pair_counts import count_nearby_pairs
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.social import FRIEND_RADIUS_KM, PAIR_COLUMNS, POSITION_COLUMNS
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.defaults import CUTOFF_DAY
from wayfold.plans.zones.attribution import last_zones
from wayfold.sources.events import DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize


def near_pairs_sharing_channel(
    spark: SparkSession, folder: str, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """List nearby user pairs that share a channel, regardless of prior contact.

    One row per pair, with its distance and number of shared channels.
    """
    events = RawLayer.in_folder(spark, folder).events()
    return social.nearby_co_subscribers(
        social.last_positions(events), social.subscriptions(events), radius_km
    )


def rank_recommendations(
    events: DataFrame, top_n: int = 10, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Return each user's `top_n` candidates by most shared channels, then most common contacts, then proximity."""
    pairs = social.friend_candidates(events, radius_km)
    candidates = with_shared_count(
        pairs, social.symmetrize_pairs(social.contacts(events)), "common_contacts"
    )
    order_by = [
        desc("shared_channels"),
        desc("common_contacts"),
        "distance_km",
        "candidate_id",
    ]
    ranked = top_n_per_group(
        social.symmetrize_pairs(candidates, "user_id", "candidate_id"),
        ["user_id"],
        order_by,
        top_n,
    )
    return ranked.select(
        "user_id",
        "rank",
        "candidate_id",
        "shared_channels",
        "common_contacts",
        "distance_km",
    )


def ranked_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten friend recommendations for each user.

    One row per user and `rank`, with the ranking criteria: shared channels, common contacts and distance.
    """
    return rank_recommendations(RawLayer.in_folder(spark, folder).events())


def build_recommendation_funnel(
    events: DataFrame, zones: ZoneIndex, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Count the users, nearby pairs, pairs remaining after each filter, and users served in each zone."""
    users = materialize(last_zones(events, zones).select(*POSITION_COLUMNS, "zone_id"))
    co_subscribers = (
        social.nearby_co_subscribers(users, social.subscriptions(events), radius_km)
        .join(
            social.contacts(events).withColumn("contacted", lit(True)),
            PAIR_COLUMNS,
            "left",
        )
        .selectExpr(*PAIR_COLUMNS, "contacted IS NULL AS strangers")
    )
    per_user = (
        social.symmetrize_pairs(co_subscribers, "user_id", "other")
        .groupBy("user_id")
        .agg(
            expr("count_if(user_id < other) AS sharing_channel"),
            expr("count_if(user_id < other AND strangers) AS recommended"),
            expr("CAST(any(strangers) AS INT) AS users_served"),
        )
    )
    stages = [
        users.selectExpr("zone_id", "1 AS users"),
        count_nearby_pairs(users, radius_km).withColumnRenamed("pairs", "nearby"),
        per_user.join(users, "user_id").drop(*POSITION_COLUMNS),
    ]
    return sum_by_key(stages, ["zone_id"])


def recommendation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report each zone's drop-off at every stage of the recommendation funnel.

    One row per zone, with the pairs remaining after the distance, channel and contact filters, and the number of
    users with at least one recommendation.
    """
    raw = RawLayer.in_folder(spark, folder)
    return build_recommendation_funnel(raw.events(), ZoneIndex(raw.cities()))


def backtest_recommendations(
    events: DataFrame,
    zones: ZoneIndex,
    cutoff_day: date,
    radius_km: float = FRIEND_RADIUS_KM,
) -> DataFrame:
    """Compute the conversion rates of recommended and non-recommended pairs per zone.

    A pair is eligible if it was nearby and had no contact just before `cutoff_day`, and converts if either user
    messages the other from that day on. Most nearby pairs are unrelated, so instead of being enumerated they are
    counted as all nearby pairs minus those that shared a channel or ever had a direct message.
    """
    past_events = events.filter(DateRange.before(cutoff_day).condition())
    users = materialize(
        last_zones(past_events, zones).select(*POSITION_COLUMNS, "zone_id")
    )
    contacts = (
        social.direct_messages(events)
        .groupBy(*PAIR_COLUMNS)
        .agg(expr(f"min(date) >= DATE '{cutoff_day}' AS only_later"))
    )
    nearby_contacts = social.with_distance(contacts, users).filter(
        f"distance_km <= {float(radius_km)}D"
    )
    co_subscribers = social.nearby_co_subscribers(
        users, social.subscriptions(past_events), radius_km, ["zone_id"]
    )
    related_counts = (
        co_subscribers.select(*PAIR_COLUMNS, "zone_id", "shared_channels")
        .join(
            nearby_contacts.selectExpr(
                *PAIR_COLUMNS, "zone_id AS writers_zone", "only_later"
            ),
            PAIR_COLUMNS,
            "full",
        )
        .selectExpr(
            "coalesce(zone_id, writers_zone) AS zone_id",
            """stack(2,
                shared_channels IS NOT NULL, if(NOT only_later, 0, 1), if(only_later, 1, 0),
                false, -1, 0
            ) AS (recommended, pairs, converted)""",
        )
    )
    nearby_counts = count_nearby_pairs(users, radius_km).withColumn(
        "recommended", lit(False)
    )
    counts = sum_by_key(
        [related_counts, nearby_counts], ["zone_id", "recommended"]
    ).filter("pairs > 0")
    return counts.selectExpr("*", "converted / pairs AS conversion_rate")


def recommendation_backtest(
    spark: SparkSession, folder: str, cutoff_day: date = CUTOFF_DAY
) -> DataFrame:
    """Backtest the recommendations as of a past date, comparing their conversion rate with a baseline.

    One row per zone for the recommended pairs, and one for its other nearby pairs with no prior contact.
    """
    raw = RawLayer.in_folder(spark, folder)
    return backtest_recommendations(raw.events(), ZoneIndex(raw.cities()), cutoff_day)
