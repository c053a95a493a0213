"""Approximate event location statistics: quantiles of distance to the zone centre, and heavy-hitter map cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from wayfold.functions.geo import is_located, map_cell
from wayfold.functions.times import month_start
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer


def distance_quantiles(
    events: DataFrame, zones: ZoneIndex, rank_error: float = 0.0002
) -> DataFrame:
    """Return the event count and approximate p50, p90 and p99 distance to the centre, per zone and month."""
    deduped = (
        events.filter(is_located()).select("event_id", "date", "lat", "lon").distinct()
    )
    quantiles = percentile_approx(
        "distance_km", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        zones.assign(deduped)
        .groupBy("zone_id", month_start().alias("month"))
        .agg(expr("count(*) AS events"), quantiles.alias("km"))
        .selectExpr(
            "zone_id",
            "month",
            "events",
            "km[0] AS p50_km",
            "km[1] AS p90_km",
            "km[2] AS p99_km",
        )
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distribution of event distances from each zone's centre.

    Returns one row per zone and month, with the radii that contain 50%, 90% and 99% of its events.
    """
    raw = RawLayer.in_folder(spark, folder)
    return distance_quantiles(raw.events(), ZoneIndex(raw.cities()))


def busiest_cells(
    events: DataFrame,
    min_share: float = 0.005,
    error: float = 0.0005,
    cells_per_degree: int = 10,
) -> DataFrame:
    """Find cells with at least `min_share` of each month's geolocated rows, including duplicates, in one pass.

    A fixed-size frequent-items sketch estimates each cell's share to within `error`, regardless of row order.
    Every cell that reaches `min_share` is returned, and none below `min_share - 2 * error` is.
    """
    threshold = min_share - error
    sketch = f"approx_top_k(cell, {math.ceil(1 / (threshold - error))}, {math.ceil(4 / error)})"
    return (
        events.filter(is_located())
        .withColumns({"month": month_start(), **map_cell(cells_per_degree)})
        .selectExpr(
            "month",
            "shiftleft(CAST(cell_y AS BIGINT), 32) + cell_x + 2147483648 AS cell",
        )
        .groupBy("month")
        .agg(expr("count(*) AS month_rows"), expr(f"{sketch} AS busiest"))
        .selectExpr("month", "month_rows", "inline(busiest)")
        .filter(f"count >= {threshold}D * month_rows")
        .selectExpr(
            "month",
            "CAST(shiftright(item, 32) AS INT) AS cell_y",
            "CAST((item & 4294967295) - 2147483648 AS INT) AS cell_x",
            "count AS estimated_rows",
            "month_rows",
        )
    )


def approx_busiest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's heavy-hitter map cells in one pass with fixed memory.

    Every cell with at least 0.5% of the rows is returned, and none below 0.4% is. Duplicate rows are counted.
    """
    return busiest_cells(RawLayer.in_folder(spark, folder).events())
