"""Streaming jobs that maintain weekly activity and daily new user counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import activity
from wayfold.operators.activity import ZONE_WEEK_KEYS
from wayfold.operators.changes import diff_snapshots
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.batches import KeyedTable
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize
from wayfold.streaming.job import StreamJob


class ZoneActivityJob(StreamJob):
    """Adds each micro-batch's new events to the stored counts per month, week and zone."""

    def __init__(self, raw: RawLayer, output: str) -> None:
        super().__init__(raw, output)
        self._zones = ZoneIndex(raw.cities())
        self._counts = KeyedTable(
            self.spark,
            f"{output}/counts",
            "month DATE, week DATE, zone_id STRING,"
            " week_message BIGINT, week_reaction BIGINT, week_subscription BIGINT",
            keys=ZONE_WEEK_KEYS,
        )

    def select(self, events: DataFrame) -> DataFrame:
        return (
            activity.located_activity(events)
            .drop("actor", "datetime")
            .dropDuplicates(["event_id"])
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        batch_counts = materialize(activity.weekly_event_counts(batch_df, self._zones))
        stored = self._counts.read(
            before=batch_id, among=batch_counts.select(*ZONE_WEEK_KEYS)
        )
        self._counts.upsert(
            batch_id, sum_by_key([stored, batch_counts], ZONE_WEEK_KEYS)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event log and return weekly message, reaction and subscription counts per zone."""
    return ZoneActivityJob.run_once(spark, folder)


class NewUsersJob(StreamJob):
    """Counts users by the date and zone of their first event, reattributing them if an earlier event arrives late."""

    def __init__(self, raw: RawLayer, output: str) -> None:
        super().__init__(raw, output)
        self._zones = ZoneIndex(raw.cities())
        self._firsts = KeyedTable(
            self.spark,
            f"{output}/firsts",
            "actor BIGINT, date DATE, zone_id STRING",
            ["actor"],
        )
        self._counts = KeyedTable(
            self.spark,
            f"{output}/counts",
            "date DATE, zone_id STRING, new_users BIGINT, total_users BIGINT",
            keys=["date", "zone_id"],
        )

    def select(self, events: DataFrame) -> DataFrame:
        user_events = activity.located_activity(events).filter("actor IS NOT NULL")
        return activity.first_events(
            user_events.select("actor", "date", "datetime", "event_id", "lat", "lon")
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        first_events = self._zones.assign(batch_df)
        self._firsts.upsert(batch_id, first_events)
        superseded = self._firsts.read(before=batch_id, among=batch_df.select("actor"))
        stored = self._counts.read(before=batch_id)
        counts_and_deltas = [
            stored.drop("total_users"),
            first_events.selectExpr("date", "zone_id", "1 AS new_users"),
            superseded.selectExpr("date", "zone_id", "-1 AS new_users"),
        ]
        updated_counts = (
            sum_by_key(counts_and_deltas, self._counts.keys)
            .filter("new_users > 0")
            .selectExpr(
                "*",
                "sum(new_users) OVER (PARTITION BY zone_id ORDER BY date) AS total_users",
            )
        )
        self._counts.merge(
            batch_id, diff_snapshots(stored, updated_counts, self._counts.keys)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event log and return daily and cumulative new user counts per zone."""
    return NewUsersJob.run_once(spark, folder)
