"""Proximity alerts for users who subscribe to the same channel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayfold.functions.geo import haversine_km, is_located, map_cell
from wayfold.functions.times import interval_sql, time_slot
from wayfold.limits import Limit
from wayfold.operators import social
from wayfold.operators.narrowing import filter_by_keys
from wayfold.operators.overlap import filter_by_shared_item
from wayfold.operators.proximity import prefilter_by_radius, join_within_radius
from wayfold.operators.skew import find_hot_keys, salted_join
from wayfold.operators.social import FRIEND_RADIUS_KM, PAIR_COLUMNS
from wayfold.sources.batches import AppendTable, HistoryTable
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize
from wayfold.streaming.job import StreamJob

ALERT_WINDOW = timedelta(minutes=15)

# Hot keys are detected on a grid of roughly 1 km cells, which are widest at the equator.
_CELLS_PER_DEGREE = 100
_CELL_DIAGONAL_KM = 1.6

_CELL_SLOT_KEY = ["cell_y", "cell_x", "slot"]
_VISIT_KEY_SQL = "struct(user_id, cell_y, cell_x, slot)"


class NearbyAlerts(StreamJob):
    """Appends an alert for each pair of messages that are close in space and time and whose senders share a channel.

    Each alert is emitted exactly once, in the micro-batch in which its second message arrives.
    Subscriptions are loaded from the full log when the job is initialized.
    """

    def __init__(
        self,
        raw: RawLayer,
        output: str,
        radius_km: float = FRIEND_RADIUS_KM,
        time_window: timedelta = ALERT_WINDOW,
    ) -> None:
        super().__init__(raw, output)
        self._radius_km = radius_km
        self._within = time_window
        self._followed = materialize(social.subscriptions(raw.events()))
        self._messages = HistoryTable(
            self.spark,
            f"{output}/messages",
            "user_id BIGINT, event_id BIGINT, datetime TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, slot BIGINT",
            sorted_by="slot",
        )
        self._alerts = AppendTable(
            self.spark,
            f"{output}/alerts",
            "left_event_id BIGINT, right_event_id BIGINT, user_left BIGINT, user_right BIGINT,"
            " alert_at TIMESTAMP_NTZ, distance_km DOUBLE",
        )

    def select(self, events: DataFrame) -> DataFrame:
        return (
            events.filter("message_from IS NOT NULL AND datetime IS NOT NULL")
            .filter(is_located())
            .selectExpr("message_from AS user_id", "event_id", "datetime", "lat", "lon")
            .dropDuplicates(["event_id"])
            .withColumn("slot", time_slot("datetime", self._within))
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        new_df = self._messages.append(batch_id, batch_df).withColumn(
            "is_new", lit(True)
        )
        history_df = self._messages.read(
            before=batch_id, among=_adjacent_time_slots(new_df)
        ).withColumn("is_new", lit(False))
        dedup_condition = (
            "a.user_id < b.user_id OR (a.user_id > b.user_id AND NOT b.is_new)"
        )
        candidate_pairs = (
            self._close_messages(new_df, new_df.unionByName(history_df))
            .filter(
                f"({dedup_condition}) AND abs(a.datetime - b.datetime) <= {interval_sql(self._within)}"
            )
            .selectExpr(
                "if(a.user_id < b.user_id, a.event_id, b.event_id) AS left_event_id",
                "if(a.user_id < b.user_id, b.event_id, a.event_id) AS right_event_id",
                "least(a.user_id, b.user_id) AS user_left",
                "greatest(a.user_id, b.user_id) AS user_right",
                "greatest(a.datetime, b.datetime) AS alert_at",
                "distance_km",
            )
        )
        self._alerts.append(
            batch_id,
            filter_by_shared_item(candidate_pairs, *PAIR_COLUMNS, self._followed),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _close_messages(self, new_df: DataFrame, all_df: DataFrame) -> DataFrame:
        """Return `a, b, distance_km` for message pairs within the radius and in the same or adjacent time slots.

        Most messages have few matches, so it is cheaper to check for shared channels after the join. In hot cells
        that would amount to a cross join, so only co-subscribers are paired there.
        """
        new_df, all_df = (
            df.withColumns(map_cell(_CELLS_PER_DEGREE)) for df in (new_df, all_df)
        )
        hot_keys = find_hot_keys(all_df, _CELL_SLOT_KEY, Limit.PAIRING_ROWS)
        non_hot_df = (
            all_df
            if hot_keys is None
            else all_df.join(hot_keys, _CELL_SLOT_KEY, "left_anti")
        )
        pairs = join_within_radius(
            new_df,
            non_hot_df,
            self._radius_km,
            different="user_id",
            slots_apart=(-1, 1),
        )
        if hot_keys is None:
            return pairs
        hot_df = materialize(all_df.join(hot_keys, _CELL_SLOT_KEY, "left_semi"))
        nearby_df = materialize(
            prefilter_by_radius(
                filter_by_keys(new_df, _adjacent_time_slots(hot_df)),
                hot_df,
                self._radius_km,
            )
        )
        return pairs.unionByName(self._close_in_crowds(nearby_df, hot_df))

    def _close_in_crowds(self, new_df: DataFrame, hot_df: DataFrame) -> DataFrame:
        """Join nearby visits (distinct user, cell and time slot) on channel, then expand them into message pairs."""

        def build_visits(messages: DataFrame) -> DataFrame:
            corner_exprs = (
                f"cell_y / {_CELLS_PER_DEGREE} AS lat",
                f"cell_x / {_CELLS_PER_DEGREE} AS lon",
            )
            visits = messages.selectExpr(
                "user_id", "slot", *corner_exprs, f"{_VISIT_KEY_SQL} AS visit"
            ).distinct()
            return materialize(visits.join(self._followed, "user_id"))

        search_radius_km = self._radius_km + 2 * _CELL_DIAGONAL_KM
        visit_pairs = join_within_radius(
            build_visits(new_df),
            build_visits(hot_df),
            search_radius_km,
            same=["channel_id"],
            different="user_id",
            slots_apart=(-1, 1),
        )
        pairs = visit_pairs.selectExpr(
            "a.visit AS visit_a", "b.visit AS visit_b"
        ).distinct()
        for side, messages in (("a", new_df), ("b", hot_df)):
            messages_by_visit = messages.selectExpr(
                f"{_VISIT_KEY_SQL} AS visit_{side}", f"struct(*) AS {side}"
            )
            pairs = salted_join(messages_by_visit, pairs, [f"visit_{side}"])
        distances = pairs.select(
            "a",
            "b",
            haversine_km("a.lat", "a.lon", "b.lat", "b.lon").alias("distance_km"),
        )
        return distances.filter(col("distance_km") <= self._radius_km)


def _adjacent_time_slots(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()


def stream_nearby_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the log and return alerts for co-subscribers who post within 1 km and 15 minutes of each other."""
    return NearbyAlerts.run_once(spark, input_dir)
