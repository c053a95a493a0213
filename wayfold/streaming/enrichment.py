"""Enrich streaming events with their zone and local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfold.functions.times import local_time
from wayfold.limits import Limit
from wayfold.operators.skew import KeySalter
from wayfold.operators.zones import ZoneIndex
from wayfold.sources import files
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import read_with_schema_of, overwrite_partitions
from wayfold.streaming.job import StreamJob


def enrich_events(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Add zone, city and local time to every event. These are null for events without valid coordinates."""
    assigned_df = zones.assign(events).withColumn("local_time", local_time("datetime"))
    enriched_df = assigned_df.unionByName(
        zones.unassigned(events), allowMissingColumns=True
    )
    return enriched_df.select(
        "event_id", "date", "actor", "zone_id", "city", "local_time"
    )


class EventEnrichmentJob(StreamJob):
    """Appends each event once to the Parquet table `events`, partitioned by date and then by micro-batch."""

    def __init__(self, raw: RawLayer, output: str) -> None:
        super().__init__(raw, output)
        self._zones = ZoneIndex(raw.cities())
        self._path = f"{output}/events"

    def select(self, events: DataFrame) -> DataFrame:
        return events.select(
            "event_id", "date", "actor", "datetime", "lat", "lon"
        ).dropDuplicates(["event_id"])

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        output_df = KeySalter(batch_df, ["date"], Limit.FILE_ROWS).deal_by_day(
            enrich_events(batch_df, self._zones)
        )
        overwrite_partitions(
            output_df.withColumn("batch", lit(batch_id)), self._path, "date", "batch"
        )

    def result(self) -> DataFrame:
        empty_df = enrich_events(self.raw.events().limit(0), self._zones)
        return (
            read_with_schema_of(empty_df, self._path)
            if files.exists(self.spark, self._path)
            else empty_df
        )


def stream_event_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream events enriched with zone and local time into a date-partitioned table.

    The table has one row per event. Duplicates are dropped no matter how late they arrive.
    """
    return EventEnrichmentJob.run_once(spark, input_dir)
