"""Channel subscriptions, and the similarity of users and channels based on them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from wayfold.operators import social
from wayfold.operators.overlap import (
    find_overlapping_pairs,
    count_partners,
    with_shared_count,
)
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.social import PAIR_COLUMNS
from wayfold.operators.totals import sum_by_key
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize


def subscription_history(events: DataFrame) -> DataFrame:
    """Return the first subscription date, subscription event count and channel size per user and channel."""
    user_channels = materialize(
        social.subscription_events(events)
        .groupBy("user_id", "channel_id")
        .agg(expr("min(date) AS first_date"), expr("count(DISTINCT event_id) AS times"))
    )
    channel_sizes = materialize(
        user_channels.groupBy("channel_id").agg(expr("count(*) AS channel_size"))
    )
    return user_channels.join(channel_sizes, "channel_id").select(
        *user_channels.columns, "channel_size"
    )


def channel_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate subscription events into the current list of subscribers.

    One row per user and channel, with the first subscription date, subscription event count and channel size.
    """
    return subscription_history(RawLayer.in_folder(spark, folder).events())


def candidate_pool_sizes(events: DataFrame) -> DataFrame:
    """Return each subscriber's exact number of co-subscribers, with and without prior contact."""
    subscriptions = social.subscriptions(events)
    pool_sizes = count_partners(subscriptions).toDF(
        "user_id", "channels", "co_subscribers"
    )
    co_subscribed_contacts = with_shared_count(
        social.contacts(events), subscriptions, "shared"
    ).filter("shared > 0")
    contacted = social.symmetrize_pairs(co_subscribed_contacts).selectExpr(
        "user_id", "1 AS contacted"
    )
    return sum_by_key([pool_sizes, contacted], ["user_id"]).selectExpr(
        "*", "co_subscribers - contacted AS candidates"
    )


def channel_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's recommendation candidates, ignoring distance.

    One row per subscriber. The counts are exact, but are computed without enumerating the candidate pairs.
    """
    return candidate_pool_sizes(RawLayer.in_folder(spark, folder).events())


def find_similar_users(
    events: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return user pairs with similar subscriptions, flagging those that have been in contact."""
    similar_pairs = find_overlapping_pairs(
        social.subscriptions(events), min_shared, min_jaccard
    )
    return (
        similar_pairs.selectExpr(
            "one AS user_left",
            "other AS user_right",
            "shared AS shared_channels",
            "jaccard",
        )
        .join(
            social.contacts(events).withColumn("in_contact", lit(True)),
            PAIR_COLUMNS,
            "left",
        )
        .fillna(False)
    )


def similar_interest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match users by subscription similarity, regardless of location.

    One row per pair with at least two shared channels and a Jaccard similarity of at least 0.5.
    """
    return find_similar_users(RawLayer.in_folder(spark, folder).events())


def audience_overlaps(subscriptions: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return `channel_id, other_channel_id, shared_users, jaccard` for overlapping channels, in both directions."""
    pairs = find_overlapping_pairs(
        subscriptions.select("channel_id", "user_id"), min_shared
    )
    return social.symmetrize_pairs(
        pairs.selectExpr("one", "other", "shared AS shared_users", "jaccard"),
        "channel_id",
        "other_channel_id",
    )


def top_similar_channels(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` channels with the most similar audience for each channel."""
    overlaps = audience_overlaps(social.subscriptions(events))
    top_overlaps = top_n_per_group(
        overlaps, ["channel_id"], [desc("jaccard"), "other_channel_id"], top_n
    )
    return top_overlaps.select(
        "channel_id", "rank", "other_channel_id", "shared_users", "jaccard"
    )


def channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """List up to five related channels for each channel, based on shared subscribers.

    One row per channel and `rank`, ranked by Jaccard similarity. A pair needs at least two shared subscribers.
    """
    return top_similar_channels(RawLayer.in_folder(spark, folder).events())
