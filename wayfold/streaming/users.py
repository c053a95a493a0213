"""Streaming jobs that maintain each user's current city, stays and sessions from out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr

from wayfold.functions.geo import is_located
from wayfold.functions.times import interval_sql, local_time, time_slot
from wayfold.operators import trails
from wayfold.operators.changes import diff_snapshots
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.users import MessageHistory
from wayfold.sources.batches import KeyedTable
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize
from wayfold.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)


def _located_messages(events: DataFrame) -> DataFrame:
    """Return messages that have a sender and coordinates.

    Stateful deduplication is unnecessary because trails keep one message per user and timestamp.
    """
    messages = events.filter("message_from IS NOT NULL").filter(is_located())
    return messages.select("message_from", "datetime", "event_id", "date", "lat", "lon")


class CurrentCityJob(StreamJob):
    """Stores each user's latest message by event time; late-arriving older messages never overwrite it."""

    def __init__(self, raw: RawLayer, output: str) -> None:
        super().__init__(raw, output)
        self._zones = ZoneIndex(raw.cities())
        self._latest = KeyedTable(
            self.spark,
            f"{output}/latest",
            "user_id BIGINT, datetime TIMESTAMP_NTZ, distance_km DOUBLE, event_id BIGINT, city STRING, timezone STRING",
            keys=["user_id"],
        )

    def select(self, events: DataFrame) -> DataFrame:
        return _located_messages(events)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        incoming = trails.zoned_messages(batch_df, self._zones, "timezone").drop("date")
        stored = self._latest.read(
            before=batch_id,
            among=batch_df.selectExpr("message_from AS user_id").distinct(),
        )
        self._latest.upsert(
            batch_id, trails.latest_message_per_user(stored.unionByName(incoming))
        )

    def result(self) -> DataFrame:
        return self._latest.read().select(
            "user_id",
            "event_id",
            expr("city AS act_city"),
            local_time("datetime").alias("local_time"),
        )


def stream_current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event log and return each user's current city and local time."""
    return CurrentCityJob.run_once(spark, folder)


class StaysJob(StreamJob):
    """Recomputes stays for the senders in each micro-batch and writes only the changed rows."""

    def __init__(self, raw: RawLayer, output: str) -> None:
        super().__init__(raw, output)
        self._history = MessageHistory(
            self.spark, f"{output}/messages", ZoneIndex(raw.cities())
        )
        self._stays = KeyedTable(
            self.spark,
            f"{output}/stays",
            "user_id BIGINT, stay_no BIGINT, city STRING, start_date DATE, end_date DATE, days INT, messages BIGINT",
            keys=["user_id", "stay_no"],
        )

    def select(self, events: DataFrame) -> DataFrame:
        return _located_messages(events)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        senders, stays = self._history.add(batch_id, batch_df)
        stored = self._stays.read(before=batch_id, among=senders)
        self._stays.merge(
            batch_id,
            diff_snapshots(stored, stays.select(*stored.columns), self._stays.keys),
        )

    def result(self) -> DataFrame:
        return self._stays.read()


def stream_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event log and return each user's stays."""
    return StaysJob.run_once(spark, folder)


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's partial sessions (single events or existing sessions) that are at most `gap` apart.

    Input columns are `user_id, started_at, ended_at, events` and `origin`, the first geolocated event. Rows are
    pre-aggregated by start time into `gap`-sized slots, so the size of each user's window partition is bounded
    by the time range rather than the event count.
    """

    def aggregate_sessions(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(events) AS events"),
            expr("min(origin) AS origin"),
        )

    window = "PARTITION BY user_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    numbered = (
        aggregate_sessions(
            partial_sessions.groupBy(
                "user_id", time_slot("started_at", gap).alias("slot")
            )
        )
        .selectExpr(
            "*",
            f"started_at - max(ended_at) OVER ({window} 1 PRECEDING) > {interval_sql(gap)} AS after_pause",
        )
        .selectExpr(
            "*", f"count_if(after_pause) OVER ({window} CURRENT ROW) AS session_no"
        )
    )
    return aggregate_sessions(numbered.groupBy("user_id", "session_no")).drop(
        "session_no"
    )


class SessionsJob(StreamJob):
    """Merges new events into each user's stored sessions; a late event may combine two sessions into one."""

    def __init__(
        self, raw: RawLayer, output: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(raw, output)
        self._zones = ZoneIndex(raw.cities())
        self._gap = gap
        self._sessions = KeyedTable(
            self.spark,
            f"{output}/sessions",
            "user_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, events BIGINT,"
            " origin STRUCT<datetime: TIMESTAMP_NTZ, event_id: BIGINT, zone_id: STRING>",
            keys=["user_id", "started_at"],
        )

    def select(self, events: DataFrame) -> DataFrame:
        valid_events = events.filter("actor IS NOT NULL AND datetime IS NOT NULL")
        return valid_events.select(
            "event_id", "actor", "datetime", "lat", "lon"
        ).dropDuplicates(["event_id"])

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        zoned = self._zones.assign(batch_df).selectExpr(
            "*", "struct(datetime, event_id, zone_id) AS origin"
        )
        incoming = zoned.unionByName(
            self._zones.unassigned(batch_df), allowMissingColumns=True
        ).selectExpr(
            "actor AS user_id",
            "datetime AS started_at",
            "datetime AS ended_at",
            "1L AS events",
            "origin",
        )
        stored = materialize(
            self._sessions.read(
                before=batch_id,
                among=batch_df.selectExpr("actor AS user_id").distinct(),
            )
        )
        sessions = merge_sessions(stored.unionByName(incoming), self._gap)
        self._sessions.merge(
            batch_id, diff_snapshots(stored, sessions, self._sessions.keys)
        )

    def result(self) -> DataFrame:
        return self._sessions.read().select(
            "user_id", "started_at", "ended_at", "events", "origin.zone_id"
        )


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event log and return user sessions (30-minute inactivity gap) with their starting zones."""
    return SessionsJob.run_once(spark, folder)
