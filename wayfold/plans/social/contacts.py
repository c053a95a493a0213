"""Reports on the direct message graph: contact pairs, their distances, and friends of friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.operators import social
from wayfold.operators.overlap import find_overlapping_pairs, with_shared_count
from wayfold.operators.social import PAIR_COLUMNS, POSITION_COLUMNS
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

_BAND_LIMITS_KM = (1, 10, 100, 1000)


def contact_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the user pairs with at least one direct message between them.

    One row per pair `u1 < u2`, with each user's sent message count and the first and last message dates.
    """
    counts = social.contact_counts(RawLayer.in_folder(spark, folder).events())
    return counts.toDF(
        "u1", "u2", "sent_by_u1", "sent_by_u2", "mutual", "first_date", "last_date"
    )


def distance_bands(events: DataFrame) -> DataFrame:
    """Aggregate contact pairs by the distance between their last positions, using 'unknown' if either is missing."""
    positions = materialize(social.last_positions(events).select(*POSITION_COLUMNS))
    pairs = with_shared_count(
        social.contact_counts(events), social.subscriptions(events), "shared_channels"
    )
    band_clauses = " ".join(
        f"WHEN distance_km <= {limit} THEN 'to_{limit}km'" for limit in _BAND_LIMITS_KM
    )
    return (
        social.with_distance(pairs, positions)
        .groupBy(
            expr(
                f"CASE WHEN distance_km IS NULL THEN 'unknown' {band_clauses} ELSE 'beyond' END AS band"
            )
        )
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(mutual) AS mutual_pairs"),
            expr("count_if(shared_channels > 0) AS sharing_channel"),
            expr("sum(sent_by_left + sent_by_right) AS messages"),
        )
    )


def contact_distance_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distances and shared channels of existing contacts to validate the recommendation rules.

    One row per distance band, based on the users' last positions.
    """
    return distance_bands(RawLayer.in_folder(spark, folder).events())


def friends_of_friends(contacts: DataFrame, min_common: int = 2) -> DataFrame:
    """Return non-contact pairs with at least `min_common` common contacts, scored by the Adamic-Adar index (2003)."""
    contacts = materialize(contacts)
    return (
        find_overlapping_pairs(
            social.symmetrize_pairs(contacts), min_common, weight="1 / ln(holders)"
        )
        .selectExpr(
            "one AS user_left",
            "other AS user_right",
            "shared AS common_contacts",
            "weight AS score",
        )
        .join(contacts, PAIR_COLUMNS, "left_anti")
    )


def mutual_contact_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest new connections between users who have contacts in common.

    One row per pair with at least two common contacts. High-degree contacts contribute less to the `score`.
    """
    return friends_of_friends(
        social.contacts(RawLayer.in_folder(spark, folder).events())
    )
