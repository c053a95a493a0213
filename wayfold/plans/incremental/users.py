"""Incremental user mart that recomputes only the users and weeks affected by new messages."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_list, lit, struct

from wayfold.functions.geo import is_located
from wayfold.functions.times import time_slot
from wayfold.operators import trails
from wayfold.operators.narrowing import prefilter_by_keys, filter_by_keys
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.ledger import ApplyBatch, BatchLedger
from wayfold.sources.batches import HistoryTable, KeyedTable, ReadHistory
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize, new_work_folder

_USER_WEEK_KEY = ("user_id", "week")
# Messages with a null timestamp sort first in a user's history, so their week must sort before all others.
_NULL_WEEK_SENTINEL = -(2**62)
_STAY_COLUMN_TYPES = {
    "stay_no": "BIGINT",
    "city": "STRING",
    "timezone": "STRING",
    "start_date": "DATE",
    "end_date": "DATE",
    "messages": "BIGINT",
    "last_seen": "TIMESTAMP_NTZ",
}


class MessageHistory:
    """The full history of geolocated messages, each with its city.

    All messages are retained because a late-arriving one can change any of a user's past stays.
    """

    def __init__(self, spark: SparkSession, path: str, zones: ZoneIndex) -> None:
        self._zones = zones
        self._messages = HistoryTable(
            spark,
            path,
            "user_id BIGINT, datetime TIMESTAMP_NTZ, distance_km DOUBLE, event_id BIGINT, date DATE,"
            " city STRING, timezone STRING",
            sorted_by="user_id",
        )

    def append(self, batch: int, events: DataFrame) -> DataFrame:
        """Append a batch's geolocated messages and return the stored rows."""
        return self._messages.append(
            batch, trails.zoned_messages(events, self._zones, "timezone")
        )

    def read(self, before: int) -> DataFrame:
        """Read the messages from batches earlier than `before`, which must be a recent batch."""
        return self._messages.read(before=before)

    def since(self, first_batch: int, before: int) -> DataFrame:
        """Read the messages from `first_batch` up to but excluding `before`, which must be a recent batch."""
        return self._messages.since(first_batch, before)

    def add(self, batch: int, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append a batch, and return the `user_id` of its senders and all of their recomputed stays."""
        new_messages = self.append(batch, events)
        senders = new_messages.select("user_id").distinct()
        return senders, trails.stays(
            self._messages.read(before=batch, among=senders).unionByName(new_messages)
        )


class UserMartStore:
    """The stored user mart and the message history it is derived from.

    An intermediate table holds each user's stays by week. A batch rereads messages only for the weeks it affects,
    and merges the recomputed stays with those stored for the user's other weeks.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: ZoneIndex) -> None:
        self._history = MessageHistory(spark, f"{folder}/messages", zones)
        stay_schema = ", ".join(map(" ".join, _STAY_COLUMN_TYPES.items()))
        self._weeks = KeyedTable(
            spark,
            f"{folder}/weeks",
            f"user_id BIGINT, week BIGINT, stays ARRAY<STRUCT<{stay_schema}>>",
            keys=_USER_WEEK_KEY,
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/mart",
            "user_id BIGINT, act_city STRING, local_time TIMESTAMP_NTZ, home_city STRING, travel_count BIGINT,"
            " travel_array ARRAY<STRING>",
            keys=["user_id"],
        )

    def apply(self, batch: int, events: DataFrame) -> None:
        """Upsert the users who sent a geolocated message in the batch."""
        self._apply(self._history.read, batch, events)

    def for_backlog(self, first_batch: int, events: DataFrame) -> ApplyBatch:
        """Return an `apply` callback that shares one history scan across a backlog of batches.

        `events` holds the events of all pending batches, starting at `first_batch`.
        """
        if not self._weeks.has_batch_before(first_batch):
            return self.apply
        backlog_messages = events.filter(is_located()).selectExpr(
            "message_from AS user_id", "datetime"
        )
        history = _with_week(self._history.read(before=first_batch))
        affected_weeks = _with_week(backlog_messages).select(*_USER_WEEK_KEY)
        pruned_history = materialize(
            prefilter_by_keys(history, affected_weeks).drop("week")
        )
        return partial(
            self._apply,
            lambda before: pruned_history.union(
                self._history.since(first_batch, before)
            ),
        )

    def _apply(self, read_history: ReadHistory, batch: int, events: DataFrame) -> None:
        new_messages = _with_week(self._history.append(batch, events))
        messages = _with_week(read_history(batch + 1))
        senders = None
        if self._weeks.has_batch_before(batch):
            messages = materialize(
                filter_by_keys(
                    messages, new_messages.select(*_USER_WEEK_KEY).distinct(), "user_id"
                )
            )
            senders = new_messages.select("user_id").distinct()
        grouped_stays = trails.stays(messages, _USER_WEEK_KEY).groupBy(*_USER_WEEK_KEY)
        self._weeks.upsert(
            batch,
            grouped_stays.agg(collect_list(struct(*_STAY_COLUMN_TYPES)).alias("stays")),
        )
        weekly_stays = self._weeks.read(before=batch + 1, among=senders).selectExpr(
            *_USER_WEEK_KEY, "inline(stays)"
        )
        self.table.upsert(
            batch,
            trails.build_user_profiles(trails.merge_period_stays(weekly_stays, "week")),
        )


def _with_week(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "week",
        coalesce(time_slot("datetime", timedelta(weeks=1)), lit(_NULL_WEEK_SENTINEL)),
    )


def update_user_mart(raw: RawLayer, output: str) -> DataFrame:
    """Apply the pending deliveries to the user mart at `output`, creating it if needed, and return the mart."""
    store = UserMartStore(raw.spark, output, ZoneIndex(raw.cities()))
    BatchLedger(raw, output).catch_up(store.apply)
    return store.table.read()


def user_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update a stored user mart, one delivery at a time.

    The result matches a full rebuild from the event log plus all new events.
    """
    return update_user_mart(
        RawLayer.in_folder(spark, folder),
        new_work_folder(spark, "user_mart_incremental"),
    )
