"""Incremental zone mart, updated by adding the count deltas from new events.

Every count is a sum of per-actor, per-day contributions. A batch can change an actor's contribution only on the
days it has events for and on the actor's first day, so only those days are recounted, once without and once with
the batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.operators import activity
from wayfold.operators.activity import (
    WEEK_COUNT_COLUMNS,
    ZONE_MONTH_WINDOW,
    ZONE_WEEK_KEYS,
)
from wayfold.operators.narrowing import prefilter_by_keys, filter_by_keys
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.incremental.ledger import ApplyBatch, BatchLedger
from wayfold.sources.batches import HistoryTable, KeyedTable, ReadHistory
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize, new_work_folder


class ZoneMartStore:
    """The stored zone mart and the geolocated events it aggregates."""

    def __init__(self, spark: SparkSession, folder: str, zones: ZoneIndex) -> None:
        self._zones = zones
        self._activity = HistoryTable(
            spark,
            f"{folder}/activity",
            "event_id BIGINT, actor BIGINT, date DATE, datetime TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE,"
            " is_msg INT, is_react INT, is_sub INT",
            sorted_by="date",
        )
        self._actors = KeyedTable(
            spark,
            f"{folder}/actors",
            "actor BIGINT, first_day DATE, days ARRAY<DATE>",
            keys=["actor"],
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/mart",
            "month DATE, week DATE, zone_id STRING,"
            " week_message BIGINT, week_reaction BIGINT, week_subscription BIGINT, week_user BIGINT,"
            " month_message BIGINT, month_reaction BIGINT, month_subscription BIGINT, month_user BIGINT",
            keys=ZONE_WEEK_KEYS,
        )

    def apply(self, batch: int, events: DataFrame) -> None:
        """Upsert the counts for the months and zones affected by the batch's events."""
        self._apply(self._activity.read, batch, events)

    def for_backlog(self, first_batch: int, events: DataFrame) -> ApplyBatch:
        """Return an `apply` callback that shares one history scan across a backlog of batches.

        `events` holds the events of all pending batches, starting at `first_batch`. One scan is enough because, in
        any of these batches, an actor's first day is either the stored one or a date in `events`.
        """
        actor_days = activity.located_activity(events).select("actor", "date")
        previous_first_days = self._actors.read(
            before=first_batch, among=actor_days.select("actor").distinct()
        ).select("actor", "first_day")
        pruned_history = materialize(
            prefilter_by_keys(
                self._activity.read(before=first_batch),
                actor_days.union(previous_first_days),
            )
        )
        return partial(
            self._apply,
            lambda before: pruned_history.union(
                self._activity.since(first_batch, before)
            ),
        )

    def _apply(self, read_history: ReadHistory, batch: int, events: DataFrame) -> None:
        new_events = self._activity.append(batch, activity.located_activity(events))
        previous_events = read_history(batch)
        actor_days = self._days_to_recount(batch, new_events)
        if self._activity.has_batch_before(batch):
            previous_events = filter_by_keys(previous_events, actor_days, "date")
        deltas = self._difference(previous_events, new_events).selectExpr(
            "*", "1 AS corrections"
        )
        stored_counts = self.table.read(before=batch).selectExpr(
            *ZONE_WEEK_KEYS, *WEEK_COUNT_COLUMNS
        )
        updated_counts = (
            activity.with_month_totals(
                sum_by_key([stored_counts, deltas], ZONE_WEEK_KEYS)
            )
            .selectExpr(
                "*", f"sum(corrections) OVER ({ZONE_MONTH_WINDOW}) > 0 AS touched"
            )
            .filter("touched")
        )
        self.table.upsert(batch, updated_counts)

    def _days_to_recount(self, batch: int, new_events: DataFrame) -> DataFrame:
        """Upsert the first day of each actor in the batch, and return the `actor, date` keys to recount.

        These are the batch's own keys plus each of its actors' previous first day.
        """
        previous_state = self._actors.read(
            before=batch, among=new_events.select("actor").distinct()
        )
        by_actor = (
            new_events.select("actor", "date")
            .union(previous_state.select("actor", "first_day"))
            .groupBy("actor")
        )
        updated_state = by_actor.agg(
            expr("min(date) AS first_day"), expr("collect_set(date) AS days")
        )
        return self._actors.upsert(batch, updated_state).selectExpr(
            "actor", "explode(days) AS date"
        )

    def _difference(
        self, previous_events: DataFrame, new_events: DataFrame
    ) -> DataFrame:
        """Return signed count deltas: the contributions with the new events minus the contributions without them."""
        signed_previous = previous_events.selectExpr(
            "*", "explode(array(1, -1)) AS sign"
        )
        signed_events = signed_previous.unionByName(
            new_events.selectExpr("*", "1 AS sign")
        )
        deduplicated = materialize(
            activity.deduplicate_by_place_and_day(signed_events, "sign")
        )
        contributions = activity.weekly_count_contributions(
            deduplicated, self._zones, "sign"
        )
        return contributions.selectExpr(
            *ZONE_WEEK_KEYS,
            *(f"sign * {name} AS {name}" for name in WEEK_COUNT_COLUMNS),
        )


def update_zone_mart(raw: RawLayer, output: str) -> DataFrame:
    """Apply the pending deliveries to the zone mart at `output`, creating it if needed, and return the mart."""
    store = ZoneMartStore(raw.spark, output, ZoneIndex(raw.cities()))
    BatchLedger(raw, output).catch_up(store.apply)
    return store.table.read()


def zone_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update a stored zone mart, including past weeks, one delivery at a time.

    The result matches a full rebuild from the event log plus all new events.
    """
    return update_zone_mart(
        RawLayer.in_folder(spark, folder),
        new_work_folder(spark, "zone_mart_incremental"),
    )
