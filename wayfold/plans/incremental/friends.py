"""Incremental friend recommendations, recomputed only around users with new positions or subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfold.functions.geo import is_located
from wayfold.operators import social
from wayfold.operators.changes import diff_snapshots
from wayfold.operators.proximity import prefilter_by_radius
from wayfold.operators.social import FRIEND_RADIUS_KM, PAIR_COLUMNS
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.concurrency import run_concurrently
from wayfold.plans.incremental.ledger import INITIAL_BATCH, BatchLedger
from wayfold.sources.batches import AppendTable, HistoryTable, KeyedTable
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize, new_work_folder

_PAIR_SCHEMA = "user_left BIGINT, user_right BIGINT"
_VALUE_SCHEMA = "zone_id STRING, local_time TIMESTAMP_NTZ"


class RecommendationStore:
    """The stored recommendations and the three state tables they are derived from.

    With `log_changes`, the pairs that each batch adds, changes and removes are retained permanently in `changes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: ZoneIndex,
        radius_km: float = FRIEND_RADIUS_KM,
        log_changes: bool = False,
    ) -> None:
        self._log_changes = log_changes
        self._zones = zones
        self._radius_km = radius_km
        self._sightings = KeyedTable(
            spark,
            f"{folder}/sightings",
            "user_id BIGINT, date DATE, ts TIMESTAMP_NTZ, event_id BIGINT, lat DOUBLE, lon DOUBLE",
            keys=["user_id"],
        )
        self._subscriptions = HistoryTable(
            spark,
            f"{folder}/subscriptions",
            "user_id BIGINT, channel_id BIGINT",
            sorted_by="user_id",
        )
        self._contacts = HistoryTable(
            spark, f"{folder}/contacts", _PAIR_SCHEMA, sorted_by="user_left"
        )
        self.changes = AppendTable(
            spark,
            f"{folder}/changes",
            f"{_PAIR_SCHEMA}, change_type STRING, {_VALUE_SCHEMA}",
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/mart",
            f"{_PAIR_SCHEMA}, {_VALUE_SCHEMA}",
            keys=PAIR_COLUMNS,
        )

    def apply(self, batch: int, events: DataFrame) -> None:
        """Ingest the batch's positions, subscriptions and contacts, then merge the changed pairs into the mart."""
        updated_positions, new_subscriptions, new_contacts = run_concurrently(
            lambda: self._note_sightings(batch, social.user_positions(events)),
            lambda: _append_new(
                self._subscriptions, batch, social.subscriptions(events)
            ),
            lambda: _append_new(self._contacts, batch, social.contacts(events)),
        )
        affected_users = materialize(
            updated_positions.select("user_id")
            .union(new_subscriptions.select("user_id"))
            .distinct()
        )

        (positions, subscriptions), contacts, previous_pairs = run_concurrently(
            lambda: self._neighbourhood(affected_users, batch),
            lambda: _read_pairs_for_users(affected_users, self._contacts, batch).union(
                new_contacts
            ),
            lambda: _read_pairs_for_users(affected_users, self.table, batch).union(
                self.table.read(before=batch, among=new_contacts)
            ),
        )
        current_pairs = social.recommendations(
            positions,
            subscriptions,
            contacts,
            self._zones,
            self._radius_km,
            involving="touched IS NOT NULL",
        )
        changes = diff_snapshots(previous_pairs.distinct(), current_pairs, PAIR_COLUMNS)
        self.table.merge(
            batch, self.changes.append(batch, changes) if self._log_changes else changes
        )

    def _note_sightings(self, batch: int, positions: DataFrame) -> DataFrame:
        """Upsert and return the latest position of each user in `positions`."""
        previous_positions = self._sightings.read(
            before=batch, among=positions.select("user_id").distinct()
        )
        return self._sightings.upsert(
            batch, social.latest_positions(previous_positions.unionByName(positions))
        )

    def _neighbourhood(
        self, users: DataFrame, batch: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the positions and subscriptions of `users` (flagged `touched`) and of users in nearby grid cells."""
        positions = self._sightings.read(before=batch + 1).filter(is_located())
        neighbours = None
        if batch != INITIAL_BATCH:
            centres = self._sightings.read(before=batch + 1, among=users).filter(
                is_located()
            )
            positions = materialize(
                prefilter_by_radius(positions, centres, self._radius_km)
            )
            neighbours = positions.select("user_id")
        flagged_positions = positions.join(
            users.withColumn("touched", lit(True)), "user_id", "left"
        )
        return flagged_positions, self._subscriptions.read(
            before=batch + 1, among=neighbours
        )


def _append_new(table: HistoryTable, batch: int, df: DataFrame) -> DataFrame:
    return table.append(
        batch, df.join(table.read(before=batch, among=df), table.columns, "left_anti")
    )


def _read_pairs_for_users(
    users: DataFrame, table: HistoryTable | KeyedTable, batch: int
) -> DataFrame:
    """Read the pairs stored before the batch that include any of `users`.

    A pair may appear twice if both of its users match.
    """
    return table.read_with_any(PAIR_COLUMNS, users, before=batch)


def update_recommendations(
    raw: RawLayer, output: str, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Merge all pending deliveries into the recommendations at `output`, and return the latest changes."""
    store = RecommendationStore(
        raw.spark, output, ZoneIndex(raw.cities()), radius_km, log_changes=True
    )
    BatchLedger(raw, output).catch_up(store.apply, at_once=True)
    delivery_batches = [
        batch for batch in store.changes.batches() if batch != INITIAL_BATCH
    ]
    return store.changes.read_batches(delivery_batches[-1:]).drop("batch")


def recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change set that brings a copy of the recommendations up to date with the inbox.

    One row per pair that is added, changed or removed. A removed pair keeps its old values.
    """
    return update_recommendations(
        RawLayer.in_folder(spark, folder),
        new_work_folder(spark, "recommendation_changes"),
    )
