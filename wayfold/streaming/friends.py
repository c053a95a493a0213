"""Incrementally update friend recommendations from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.social import FRIEND_RADIUS_KM
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.friends import RecommendationStore
from wayfold.sources.raw import RawLayer
from wayfold.streaming.job import StreamJob


class FriendRecommendationsJob(StreamJob):
    """Inserts, updates and deletes recommended user pairs as locations, subscriptions and direct messages arrive."""

    def __init__(
        self, raw: RawLayer, output: str, radius_km: float = FRIEND_RADIUS_KM
    ) -> None:
        super().__init__(raw, output)
        self._store = RecommendationStore(
            self.spark, output, ZoneIndex(raw.cities()), radius_km
        )

    def select(self, events: DataFrame) -> DataFrame:
        return events.filter(
            "message_from IS NOT NULL OR subscription_user IS NOT NULL"
        ).drop("message_id", "datetime", "reaction_from", "registration_user", "actor")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self._store.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._store.table.read()


def stream_friend_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the log and return the current friend recommendations."""
    return FriendRecommendationsJob.run_once(spark, input_dir)
