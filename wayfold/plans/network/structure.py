"""Connected components, communities and PageRank on the direct message graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import social
from wayfold.operators.communities import detect_communities
from wayfold.operators.graph import connected_components, page_rank
from wayfold.sources.raw import RawLayer


def contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the mutual contact graph.

    Returns one row per user with a mutual contact. The component id is the smallest user id in the component.
    """
    edges = social.mutual_contacts(RawLayer.in_folder(spark, folder).events())
    return connected_components(edges).toDF("user_id", "component_id", "component_size")


def contact_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly message each other.

    Returns one row per user with a contact. The community id is the smallest user id in the community.
    """
    contacts = social.contacts(RawLayer.in_folder(spark, folder).events())
    return detect_communities(contacts).toDF(
        "user_id", "degree", "community_id", "community_size"
    )


def contact_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score user influence with PageRank over sender-to-recipient edges.

    Returns one row per user with a contact. Scores average 1; `writers` is the in-degree (distinct senders).
    """
    messages = social.direct_messages(RawLayer.in_folder(spark, folder).events())
    return page_rank(messages.select("sender", "recipient").distinct()).toDF(
        "user_id", "score", "writers"
    )
