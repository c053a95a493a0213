"""Activity heatmaps on a map grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from wayfold.functions.geo import map_cell
from wayfold.operators.activity import located_activity
from wayfold.sources.raw import RawLayer


def build_heatmap(
    events: DataFrame, zoom_levels: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Count events, messages and distinct users per map cell at each zoom level (cells per degree)."""
    return (
        located_activity(events)
        .select("event_id", "actor", "lat", "lon", "is_msg")
        .distinct()
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(map_cell("cells_per_degree"))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            expr("count(*) AS events"),
            expr("sum(is_msg) AS messages"),
            expr("count(DISTINCT actor) AS users"),
        )
    )


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and users on map tiles of 1, 0.1 and 0.01 degrees for heatmap rendering.

    Returns one row per tile size and non-empty tile.
    """
    return build_heatmap(RawLayer.in_folder(spark, folder).events())
