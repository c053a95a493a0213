"""Restate all tables that depend on the city directory after it changes.

Adding or removing one city can reassign events anywhere, affecting stays, home cities and local times, so the full
history is rezoned. The current directory is stored alongside the tables as a baseline for the next change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.marts.refresh import marts_with_zones, read_marts, write_marts
from wayfold.plans.zones.attribution import zoned_events
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import mart_folder, publish_mart
from wayfold.sources.workspace import materialize

_ATTRIBUTION = "nearest_city"
_DIRECTORY = "cities"


def store_zoned_tables(raw: RawLayer, output: str) -> DataFrame:
    """Write event zone assignments, the three marts and the valid cities under `output`, and return those cities."""
    raw.check_cities()
    raw = raw.with_frozen_cities()
    zones = ZoneIndex(raw.cities())
    publish_mart(zoned_events(raw.events(), zones), output, _ATTRIBUTION)
    write_marts(raw, output, marts=marts_with_zones(zones))
    return publish_mart(zones.cities, output, _DIRECTORY)


def restate_zones(raw: RawLayer, output: str) -> DataFrame:
    """Rebuild the zoned tables under `output` from an updated city directory and return a change summary.

    Returns one row per zone in either directory: its status (added, removed or kept), events gained and lost, and
    message, resident and recommended pair counts before and after. The rebuild is idempotent.
    """
    attribution_path = mart_folder(output, _ATTRIBUTION)
    metrics_before = materialize(_zone_metrics(raw.spark, output, "before"))
    previous = materialize(
        raw.spark.read.parquet(attribution_path).selectExpr(
            "event_id", "zone_id AS former_zone"
        )
    )
    store_zoned_tables(raw, output)

    reassigned = previous.join(
        raw.spark.read.parquet(attribution_path), "event_id", "full"
    ).filter("NOT former_zone <=> zone_id")
    deltas = reassigned.selectExpr(
        "stack(2, zone_id, 1, 0, former_zone, 0, 1) AS (zone_id, gained, lost)"
    )
    metrics = sum_by_key(
        [deltas.dropna(), metrics_before, _zone_metrics(raw.spark, output, "after")],
        ["zone_id"],
    )
    status = "CASE WHEN listed_before = 0 THEN 'added' WHEN listed_after = 0 THEN 'removed' ELSE 'kept' END AS status"
    metric_cols = (
        f"{name}_{suffix}"
        for name in ("messages", "residents", "pairs")
        for suffix in ("before", "after")
    )
    return materialize(
        metrics.selectExpr("zone_id", status, "gained", "lost", *metric_cols)
    )


def _zone_metrics(spark: SparkSession, output: str, suffix: str) -> DataFrame:
    users, zones, pairs = (mart for _, mart in read_marts(spark, output))
    cities = spark.read.parquet(mart_folder(output, _DIRECTORY))
    residents = cities.join(
        users.groupBy(users.home_city.alias("city")).count(), "city", "left"
    )
    metrics = [
        residents.selectExpr(
            "zone_id", f"1 AS listed_{suffix}", f"count AS residents_{suffix}"
        ),
        zones.selectExpr("zone_id", f"week_message AS messages_{suffix}"),
        pairs.selectExpr("zone_id", f"1 AS pairs_{suffix}"),
    ]
    return sum_by_key(metrics, ["zone_id"])
