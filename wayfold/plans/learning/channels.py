"""Recommend channels based on co-subscriptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from wayfold.operators import social
from wayfold.operators.ranking import top_n_per_group, with_global_index
from wayfold.operators.skew import salted_join
from wayfold.plans.defaults import CUTOFF_DAY
from wayfold.plans.learning.history import EventHistory
from wayfold.plans.social.channels import audience_overlaps
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

# Pseudocount added to each channel's followers, so a small sample such as two out of three doesn't give a strong rule.
_PRIOR_FOLLOWERS = 5
_POPULARITY_PAGE_SIZE = 4


def suggest_channels(subscriptions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each subscriber's `top_n` highest-scoring channels among those they don't follow.

    Each co-subscription defines an association rule "follows A -> follows B", and popularity is a rule that applies
    to all users. A channel's score is the highest confidence among the rules that apply to the user. Rules are ranked
    by confidence and split into pages. Each user is joined to only enough pages to guarantee `top_n` unfollowed
    channels that outrank everything on later pages.
    """
    subscriptions = materialize(subscriptions)
    follower_counts = materialize(
        subscriptions.groupBy("channel_id").agg(expr("count(*) AS followers"))
    )
    users = materialize(
        subscriptions.groupBy("user_id").agg(expr("count(*) AS channels"))
    )
    pages_sql = f"explode(sequence(0, (channels + {top_n - 1}) DIV {_POPULARITY_PAGE_SIZE})) AS page"

    rank_sql = "row_number() OVER (PARTITION BY channel_id ORDER BY shared_users DESC, other_channel_id) - 1"
    rules = (
        audience_overlaps(subscriptions, min_shared=1)
        .join(follower_counts, "channel_id")
        .selectExpr(
            "channel_id",
            f"({rank_sql}) DIV {_POPULARITY_PAGE_SIZE} AS page",
            "other_channel_id AS suggestion",
            f"shared_users / (followers + {_PRIOR_FOLLOWERS}) AS score",
        )
    )
    user_pages = materialize(subscriptions.join(users, "user_id")).selectExpr(
        "user_id", "channel_id", pages_sql
    )
    by_rule = salted_join(user_pages, materialize(rules), ["channel_id", "page"]).drop(
        "channel_id"
    )
    popularity_ranking = with_global_index(
        follower_counts, [desc("followers"), "channel_id"]
    ).selectExpr(
        "channel_id AS suggestion",
        f"position DIV {_POPULARITY_PAGE_SIZE} AS page",
        f"followers / {max(users.count(), 1)} AS score",
    )
    by_popularity = salted_join(
        users.selectExpr("user_id", pages_sql), popularity_ranking, ["page"]
    )

    candidates = by_rule.unionByName(by_popularity).groupBy(
        "user_id", expr("suggestion AS channel_id")
    )
    eligible = candidates.agg(expr("max(score) AS score")).join(
        subscriptions, ["user_id", "channel_id"], "left_anti"
    )
    top_channels = top_n_per_group(
        eligible, ["user_id"], [desc("score"), "channel_id"], top_n
    )
    return top_channels.select("user_id", "rank", "channel_id", "score")


def channel_suggestions(
    spark: SparkSession, folder: str, cut_day: date = CUTOFF_DAY
) -> DataFrame:
    """Recommend ten channels to each subscriber, based on what other followers of their channels subscribe to.

    Returns one row per user and `rank`, using only subscriptions from before the cutoff date.
    """
    return suggest_channels(
        social.subscriptions(
            EventHistory(RawLayer.in_folder(spark, folder).events(), cut_day).events
        )
    )
