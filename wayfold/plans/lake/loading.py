"""Partition the event log by date and append deliveries to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from wayfold.functions.geo import is_located
from wayfold.limits import Limit
from wayfold.operators.deliveries import get_delivery_days, filter_new_events
from wayfold.operators.narrowing import filter_by_keys
from wayfold.operators.skew import KeySalter
from wayfold.operators.totals import sum_by_key
from wayfold.sources import files, schemas
from wayfold.sources.events import ALL_DAYS, DateRange, read_log
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import (
    append_partitions,
    overwrite_days,
    overwrite_partitions,
)
from wayfold.sources.workspace import materialize, new_work_folder


def write_lake(raw: RawLayer, output: str, days: DateRange = ALL_DAYS) -> DataFrame:
    """Write deduplicated events to `events` under `output`, routing rows with a null `event` to `quarantine`.

    Only the given days are overwritten. Returns daily reconciliation counts for the source and both tables.
    """
    log = raw.log(days)
    lake_path = f"{output}/events"
    quarantine_path = f"{output}/quarantine"
    salter = KeySalter(log, ["date"], Limit.FILE_ROWS)
    for path, condition in (
        (lake_path, "event IS NOT NULL"),
        (quarantine_path, "event IS NULL"),
    ):
        overwrite_days(
            salter.deal_by_day(log.filter(condition).dropDuplicates(["event_id"])),
            path,
            "date",
            days,
        )

    source = (
        log.groupBy("date", "event_id")
        .count()
        .selectExpr("date", "count AS rows_read", "count - 1 AS repeats")
    )
    quarantined = read_log(raw.spark, quarantine_path, days).selectExpr(
        "date", "1 AS quarantined"
    )
    stored = read_log(raw.spark, lake_path, days).select(
        "date", expr("1 AS stored"), is_located().cast("int").alias("located")
    )
    return sum_by_key([source, quarantined, stored], ["date"])


def event_lake_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw log to a date-partitioned lake, so that jobs can read individual days.

    Returns one row per day, accounting for every input row as a duplicate, quarantined or stored.
    """
    return write_lake(RawLayer.in_folder(spark, folder), new_work_folder(spark, "lake"))


class MergedLog:
    """An append-only log partitioned by `date` that tracks each event's delivery date (null for the initial load)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/events"
        self.quarantine_path = f"{folder}/quarantine"

    def read(self) -> DataFrame:
        """Read the nested events with their `delivered_on` date."""
        return self.spark.read.schema(schemas.INBOX).parquet(self.path)

    def start_from(self, log: DataFrame) -> None:
        """Deduplicate and store the existing log, unless a previous run has completed this initial load."""
        marker_path = f"{self.path}/_STARTED"
        if not files.exists(self.spark, marker_path):
            deduped = log.dropDuplicates(["event_id"]).withColumn(
                "delivered_on", lit(None).cast("date")
            )
            overwrite_partitions(
                KeySalter(log, ["date"], Limit.FILE_ROWS).deal_by_day(deduped),
                self.path,
                "date",
            )
            files.touch(self.spark, marker_path)

    def append(self, inbox: DataFrame) -> None:
        """Quarantine rows with a null date and append new events to their date partitions, one delivery at a time.

        New events are identified against the stored log, in one pass for all deliveries. This makes the append
        idempotent: a replayed or resumed delivery adds only the events that are still missing.
        """
        undated = inbox.filter("date IS NULL").dropDuplicates(
            ["event_id", "delivered_on"]
        )
        overwrite_partitions(undated, self.quarantine_path, "delivered_on")

        new_events = materialize(filter_new_events(inbox, self.read()))
        salter = KeySalter(new_events, ["delivered_on", "date"], Limit.FILE_ROWS)
        for day in get_delivery_days(new_events):
            delivery = new_events.filter(DateRange.only(day).condition("delivered_on"))
            append_partitions(salter.deal_by_day(delivery), self.path, "date")

    def outcomes(self, inbox: DataFrame) -> DataFrame:
        """Return the load outcome of each delivered event, with its stored date and coordinates."""
        delivered = inbox.selectExpr(
            "event_id", "delivered_on", "date IS NULL AS undated"
        ).distinct()
        stored = filter_by_keys(
            self.read(), inbox.select("event_id").distinct()
        ).select(
            "event_id",
            col("delivered_on").alias("brought_on"),
            col("date").alias("stored_date"),
            *(
                when(is_located(), col(name)).alias(f"stored_{name}")
                for name in ("lat", "lon")
            ),
        )
        outcome = """CASE WHEN undated THEN 'quarantined'
                          WHEN brought_on IS NULL THEN 'known'
                          WHEN brought_on = delivered_on THEN 'appended'
                          ELSE 'resent' END AS outcome"""
        return delivered.join(stored, "event_id", "left").selectExpr(
            "event_id",
            "delivered_on",
            outcome,
            "stored_date",
            "stored_lat",
            "stored_lon",
        )


def append_deliveries(raw: RawLayer, output: str) -> DataFrame:
    """Append new inbox events to the merged log at `output`, and return each delivered event's outcome."""
    merged_log = MergedLog(raw.spark, output)
    inbox = raw.inbox()
    merged_log.start_from(raw.log())
    merged_log.append(inbox)
    return merged_log.outcomes(inbox)


def event_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the inbox to the stored log, ensuring that each event is stored exactly once.

    Returns one row per event and delivery, with its `outcome`: quarantined, known, resent or appended.
    """
    return append_deliveries(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "merged_log")
    )
