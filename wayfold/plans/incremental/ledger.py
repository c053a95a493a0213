"""Batch tracking that applies deliveries to a stored mart in order and exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit

from wayfold.operators.deliveries import get_delivery_days, filter_new_events
from wayfold.sources import files
from wayfold.sources.batches import AppendTable
from wayfold.sources.events import flatten
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize, scratch_space

INITIAL_BATCH = 0

ApplyBatch = Callable[[int, DataFrame], None]
ApplyBatchFactory = Callable[[int, DataFrame], ApplyBatch]


class BatchLedger:
    """A write-ahead log, stored alongside a mart, that tracks accepted events and applied batches.

    The event log is batch 0, and deliveries are numbered sequentially as they are accepted. Events are persisted
    with their batch number before they are applied, and a commit marker is written afterwards. An interrupted batch
    is therefore retried with identical events, regardless of what has arrived since.
    """

    def __init__(self, raw: RawLayer, folder: str) -> None:
        self._raw = raw
        self._ticks = f"{folder}/ledger/applied"
        self._logged = AppendTable(
            raw.spark, f"{folder}/ledger/logged", "event_id BIGINT"
        )
        # Each delivery also gets a header row with a null event_id, so that empty deliveries are recorded too.
        schema = f"{raw.events().schema.toDDL()}, delivered_on DATE, due_in BIGINT"
        self._accepted = AppendTable(raw.spark, f"{folder}/ledger/accepted", schema)

    def is_applied(self, batch: int) -> bool:
        """Return whether the batch has a commit marker."""
        return files.exists(self._raw.spark, f"{self._ticks}/{batch}")

    def catch_up(
        self,
        apply_batch: ApplyBatch,
        at_once: bool = False,
        for_backlog: ApplyBatchFactory | None = None,
    ) -> None:
        """Call `apply_batch(batch, events)` for the event log and then for each delivery, skipping applied batches.

        With `at_once`, all pending deliveries form one batch. If several batches are pending,
        `for_backlog(first_batch, events)` receives all of their events and returns the callback to use for those
        batches instead of `apply_batch`.
        """
        if not self.is_applied(INITIAL_BATCH):
            events = self._raw.events()
            self._logged.append(INITIAL_BATCH, events.select("event_id"))
            self._apply(apply_batch, INITIAL_BATCH, events)
        self._apply_accepted(apply_batch, for_backlog)
        self._accept_waiting(at_once)
        self._apply_accepted(apply_batch, for_backlog)

    def delivery_day(self, batch: int) -> date | None:
        """Return the batch's latest delivery date, or None for the initial batch."""
        if batch == INITIAL_BATCH:
            return None
        return self._accepted_rows(batch).agg(F.max("delivered_on")).first()[0]

    def _accepted_rows(self, *batches: int) -> DataFrame:
        """Read the batches' rows. Batches accepted together share a folder, named after the last batch number."""
        folder_batch = min(
            stored_batch
            for stored_batch in self._accepted.batches()
            if stored_batch >= max(batches)
        )
        return (
            self._accepted.read_batches([folder_batch])
            .filter(col("due_in").isin(*batches))
            .drop("batch", "due_in")
        )

    def _accept_waiting(self, at_once: bool) -> None:
        """Persist the new events of all pending deliveries, scanning the known event ids only once.

        A delivery is pending if its date is new or it has an unseen event, even if later dates are already applied.
        """
        inbox = flatten(self._raw.inbox())
        accepted = self._accepted.read()
        with scratch_space(self._raw.spark):
            new_events = materialize(
                filter_new_events(
                    inbox, self._logged.read().union(accepted.select("event_id"))
                )
            )
            new_days = inbox.select("delivered_on").subtract(
                accepted.filter("event_id IS NULL").select("delivered_on")
            )
            pending_days = get_delivery_days(
                new_days.union(new_events.select("delivered_on"))
            )
            if pending_days:
                last_batch = max(self._accepted.batches(), default=INITIAL_BATCH)
                headers = self._raw.spark.range(1).select(
                    explode(lit(pending_days)).alias("delivered_on")
                )
                batch_offset = (
                    lit(1).cast("bigint")
                    if at_once
                    else array_position(lit(pending_days), col("delivered_on"))
                )
                ledger_rows = new_events.unionByName(
                    headers, allowMissingColumns=True
                ).withColumn("due_in", last_batch + batch_offset)
                num_batches = 1 if at_once else len(pending_days)
                if num_batches > 1:
                    # Cluster rows by batch so that Parquet can skip the other batches when one is read.
                    ledger_rows = ledger_rows.hint(
                        "rebalance", "due_in"
                    ).sortWithinPartitions("due_in")
                self._accepted.append(last_batch + num_batches, ledger_rows)

    def _apply_accepted(
        self, apply_batch: ApplyBatch, for_backlog: ApplyBatchFactory | None
    ) -> None:
        previous_batch, last_batch = [
            INITIAL_BATCH,
            INITIAL_BATCH,
            *self._accepted.batches(),
        ][-2:]
        pending_batches = [
            batch
            for batch in range(previous_batch + 1, last_batch + 1)
            if not self.is_applied(batch)
        ]
        with scratch_space(self._raw.spark):
            if for_backlog and len(pending_batches) > 1:
                apply_batch = for_backlog(
                    pending_batches[0],
                    self._accepted_rows(*pending_batches).filter(
                        "event_id IS NOT NULL"
                    ),
                )
            for batch in pending_batches:
                self._apply(
                    apply_batch,
                    batch,
                    self._accepted_rows(batch).filter("event_id IS NOT NULL"),
                )

    def _apply(self, apply_batch: ApplyBatch, batch: int, events: DataFrame) -> None:
        with scratch_space(self._raw.spark):
            apply_batch(batch, events)
        files.touch(self._raw.spark, f"{self._ticks}/{batch}")
