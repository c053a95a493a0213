"""Cluster user positions into zones and users into mobility segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.geo import (
    EARTH_RADIUS_KM,
    latitude_sql,
    longitude_sql,
    unit_vector,
)
from wayfold.operators import social, trails
from wayfold.operators.models import fit_kmeans_centres
from wayfold.operators.trails import HOME_MIN_DAYS
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.directories import format_degrees, write_directory
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize, new_work_folder


def write_learned_zones(raw: RawLayer, output: str, count: int = 25) -> DataFrame:
    """Fit zone centres to users' latest positions with spherical k-means, and write them as a city directory file.

    Returns each user's zone according to that file, which the marts can use instead of the manually maintained one.
    """
    positions = materialize(
        social.last_positions(raw.events()).select("user_id", "lat", "lon")
    )
    centres = fit_kmeans_centres(
        positions.withColumns(unit_vector()),
        "user_id",
        "xyz",
        count,
        1e-12,
        distance="cosine",
    )
    directory_rows = (
        raw.spark.createDataFrame(
            pa.table(
                {"zone_no": np.arange(len(centres)), **dict(zip("xyz", centres.T))}
            )
        )
        .selectExpr(
            "zone_no",
            f"{latitude_sql('x', 'y', 'z')} AS lat",
            f"{longitude_sql('x', 'y')} AS lon",
        )
        .select(
            F.expr("CAST(zone_no AS STRING) AS id"),
            F.expr("concat('Zone ', zone_no) AS city"),
            format_degrees("lat").alias("lat"),
            format_degrees("lon").alias("lng"),
        )
    )
    write_directory(directory_rows.hint("rebalance"), output)

    cities = RawLayer(raw.spark, cities_path=output).cities()
    zones = ZoneIndex(
        cities.selectExpr(
            "zone_id", "lat", "lon", "lat AS centre_lat", "lon AS centre_lon"
        )
    )
    return zones.assign(positions).selectExpr(
        "user_id",
        "CAST(zone_id AS INT) AS zone_no",
        "centre_lat",
        "centre_lon",
        "distance_km",
    )


def learned_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Build a city directory of 25 zones by clustering user positions.

    It is written in the format of the manually maintained file. Returns one row per geolocated user with their zone.
    """
    return write_learned_zones(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "learned_zones")
    )


# Segmentation features. Log transforms prevent a single highly mobile outlier from forming its own cluster.
_MOVEMENT_FEATURES = (
    "ln(cities)",
    "log1p(gyration_km)",
    "sqrt(move_rate)",
    "away_share",
    "return_share",
    "if(relocated, 1, 0)",
)

_SEGMENT_KIND_SQL = """CASE WHEN relocated_share >= 0.5 THEN 'movers'
                WHEN mean_cities < 1.5 THEN 'settled'
                WHEN return_share >= 0.5 AND move_rate >= 0.2 THEN 'commuters'
                WHEN away_share >= 0.25 THEN 'travellers'
                ELSE 'occasional travellers' END"""


def build_movement_features(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Aggregate each user's stays into movement features.

    In addition to the `messages` and `cities` counts, these are the radius of gyration (by chord distance), moves
    per message, the share of messages sent outside the main city, the share of stays in a previously visited city,
    and whether the user has had more than one home city.
    """
    messages = (
        trails.zoned_messages(events, zones, "lat", "lon")
        .withColumns(unit_vector())
        .drop("lat", "lon")
    )
    centroid_norm = "hypot(hypot(sum(x), sum(y)), sum(z)) / sum(messages)"
    return (
        trails.stays(messages, summed="xyz")
        .groupBy("user_id", "city")
        .agg(
            F.expr("count(*) AS stays"),
            F.expr("max(days) AS longest"),
            *(F.expr(f"sum({name}) AS {name}") for name in ("messages", *"xyz")),
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("count(*) AS cities"),
            F.expr(
                f"round({EARTH_RADIUS_KM}D * sqrt(greatest(1 - pow({centroid_norm}, 2), 0)), 1) AS gyration_km"
            ),
            F.expr("(sum(stays) - 1) / sum(messages) AS move_rate"),
            F.expr("1 - max(messages) / sum(messages) AS away_share"),
            F.expr("1 - count(*) / sum(stays) AS return_share"),
            F.expr(f"count_if(longest >= {HOME_MIN_DAYS}) > 1 AS relocated"),
        )
    )


def with_segment(features: DataFrame, count: int = 5) -> DataFrame:
    """Add `segment_no`, the user's k-means cluster on the standardised movement features."""
    features = materialize(features)
    stats = features.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _MOVEMENT_FEATURES)
    ).first()
    scaled = [
        f"({expr} - {mean or 0:.6f}D) / {max(stddev or 0, 1e-6):.6f}D"
        for expr, (mean, stddev) in zip(_MOVEMENT_FEATURES, stats)
    ]
    centres = fit_kmeans_centres(features, "user_id", scaled, count, tolerance=1e-3)
    distances = ", ".join(
        " + ".join(f"pow({expr} - {coord}D, 2)" for expr, coord in zip(scaled, c))
        for c in centres
    )
    return features.selectExpr(
        "*", f"CAST(array({distances}) AS ARRAY<DOUBLE>) AS distances"
    ).selectExpr(
        *features.columns,
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS segment_no",
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return one row per segment with a descriptive label (`kind`), user count, user share and feature means."""
    metrics = {
        "mean_messages": "avg(messages)",
        "mean_cities": "avg(cities)",
        "mean_gyration_km": "avg(gyration_km)",
        "move_rate": "avg(move_rate)",
        "away_share": "avg(away_share)",
        "return_share": "avg(return_share)",
        "relocated_share": "avg(if(relocated, 1D, 0D))",
    }
    return (
        segmented.groupBy("segment_no")
        .agg(
            F.expr("count(*) AS users"),
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        )
        .withColumn("all_users", segmented.selectExpr("count(*)").scalar())
        .selectExpr(
            "segment_no",
            f"{_SEGMENT_KIND_SQL} AS kind",
            "users",
            "users / all_users AS user_share",
            *metrics,
        )
    )


def mobility_segments(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Segment users by travel behaviour and profile each segment.

    Returns one row per segment with its descriptive label (`kind`), size and feature means.
    """
    raw = RawLayer.in_folder(spark, folder)
    features = build_movement_features(raw.events(), ZoneIndex(raw.cities()))
    return describe_segments(with_segment(features, count))
