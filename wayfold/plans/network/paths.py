"""Contact graph traversals: shortest paths between recommended users, and zone inference by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import social
from wayfold.operators.graph import (
    to_bidirectional_edges,
    shortest_path_lengths,
    propagate_labels,
)
from wayfold.operators.social import PAIR_COLUMNS
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.zones.attribution import last_zones
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize


def recommendation_hops(
    spark: SparkSession, folder: str, max_depth: int = 4
) -> DataFrame:
    """Compute the shortest path length between the users in each recommended pair.

    `hops` is the number of mutual-contact edges on the path, or null if it exceeds `max_depth`.
    """
    events = RawLayer.in_folder(spark, folder).events()
    return shortest_path_lengths(
        social.mutual_contacts(events),
        social.friend_candidates(events).select(*PAIR_COLUMNS),
        max_depth,
    )


def infer_zones_from_contacts(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return a zone for each user with a location or contact: their own, one inferred by contact vote, or null."""
    contacts = materialize(social.contacts(events))
    labels = propagate_labels(
        contacts,
        last_zones(events, zones).selectExpr("user_id AS node", "zone_id AS label"),
    )
    all_users = labels.join(
        to_bidirectional_edges(contacts).select("node").distinct(), "node", "full"
    )
    return all_users.selectExpr(
        "node AS user_id", "label AS zone_id", "steps AS found_in_round", "votes"
    )


def city_from_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign users without a location to the most common zone among their contacts.

    Returns one row per user with a location or contact, with the propagation round and votes, or nulls if unreached.
    """
    raw = RawLayer.in_folder(spark, folder)
    return infer_zones_from_contacts(raw.events(), ZoneIndex(raw.cities()))
