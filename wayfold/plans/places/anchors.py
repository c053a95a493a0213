"""Each user's typical position: the geometric median of their events on the sphere.

The search stops once lower bounds prove that none of the user's own locations improves the mean distance by more
than 0.5% plus five metres. For most users, the distinct locations fit in one row and are searched in a single task.
For hot keys, they stay distributed across tasks and the same lower bounds are computed with aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, expr, struct, xxhash64

from wayfold.functions.batch_geometry import (
    MEDIAN_FACTOR,
    MEDIAN_SLACK_KM,
    MIN_ARC,
    geometric_medians,
)
from wayfold.functions.geo import EARTH_RADIUS_KM, haversine_km, is_located, unit_vector
from wayfold.limits import Limit
from wayfold.operators.ranking import first_per_group, top_n_per_group
from wayfold.operators.skew import KeySalter, find_hot_keys, repartition_by_keys
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import drop_materialized, materialize

_CANDIDATES_PER_PASS = 32


def anchor_points(positions: DataFrame) -> DataFrame:
    """Compute `user_id, events, anchor_lat, anchor_lon, mean_km` from one geolocated row per event."""
    locations = materialize(
        positions.groupBy("user_id", "lat", "lon").agg(expr("count(*) AS weight"))
    )
    hot_keys = find_hot_keys(locations, ["user_id"], Limit.LISTED_SPOTS)
    if hot_keys is None:
        return _solve_in_task(locations)
    non_skewed, skewed = (
        locations.join(hot_keys, "user_id", how) for how in ("left_anti", "left_semi")
    )
    return _solve_in_task(non_skewed).unionByName(_solve_distributed(skewed))


def _solve_in_task(locations: DataFrame) -> DataFrame:
    """Compute geometric medians with an Arrow UDF, for users with a bounded number of weighted locations."""
    median_udf = arrow_udf(geometric_medians, "lat DOUBLE, lon DOUBLE, mean_km DOUBLE")
    sorted_locations = "sort_array(collect_list(struct(weight, lat, lon)))"
    return (
        repartition_by_keys(locations, "user_id")
        .groupBy("user_id")
        .agg(
            expr("sum(weight) AS events"),
            median_udf(expr(sorted_locations)).alias("median"),
        )
        .selectExpr(
            "user_id",
            "events",
            "median.lat AS anchor_lat",
            "median.lon AS anchor_lon",
            "median.mean_km",
        )
    )


def _solve_distributed(locations: DataFrame) -> DataFrame:
    """Evaluate and prune candidate locations in batches until none can beat the best by more than the tolerance."""
    locations = locations.withColumns(unit_vector())
    salter = KeySalter(locations, ["user_id"])
    descent = " + ".join(
        f"plane.descent_{axis} * ({axis} - plane.trial.{axis})" for axis in "xyz"
    )
    lower_bound = f"plane.mean_km - {EARTH_RADIUS_KM}D * ({descent})"
    can_improve = f"forall(planes, plane -> {MEDIAN_FACTOR}D * ({lower_bound}) + {MEDIAN_SLACK_KM}D < array_min(planes.mean_km))"

    candidates, best = locations, None
    while best is None or not candidates.isEmpty():
        trials = top_n_per_group(
            candidates, ["user_id"], [xxhash64("lat", "lon")], _CANDIDATES_PER_PASS
        )
        evaluated = _tangent_planes(
            salter.look_up(
                locations,
                materialize(trials.selectExpr("user_id", "struct(*) AS trial")),
            )
        )
        evaluated = materialize(
            evaluated if best is None else evaluated.unionByName(best)
        )
        best = first_per_group(evaluated, ["user_id"], ["mean_km"])
        planes = materialize(
            evaluated.groupBy("user_id").agg(
                collect_list(struct(*evaluated.columns)).alias("planes")
            )
        )
        previous_candidates = candidates
        candidates = materialize(
            salter.look_up(candidates, planes).filter(can_improve).drop("planes")
        )
        drop_materialized(previous_candidates, planes)
    return best.selectExpr(
        "user_id",
        "events",
        "trial.lat AS anchor_lat",
        "trial.lon AS anchor_lon",
        "mean_km",
    )


def _tangent_planes(locations_by_trial: DataFrame) -> DataFrame:
    """Compute the event count, mean distance and its negative gradient along each axis, per user and `trial`."""
    gradient_weight = f"weight / greatest(sin(km / {EARTH_RADIUS_KM}D), {MIN_ARC}D)"
    descents = (
        f"sum({gradient_weight} * ({axis} - trial.{axis})) / sum(weight) AS descent_{axis}"
        for axis in "xyz"
    )
    agg_exprs = (
        "sum(weight) AS events",
        "sum(weight * km) / sum(weight) AS mean_km",
        *descents,
    )
    distances = locations_by_trial.withColumn(
        "km", haversine_km("lat", "lon", "trial.lat", "trial.lon")
    )
    return distances.groupBy("user_id", "trial").agg(*map(expr, agg_exprs))


def user_anchor_point(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a representative location for each user that is robust to outliers.

    Returns one row per user with a geolocated event, including the mean distance from the anchor to their events.
    """
    located = (
        RawLayer.in_folder(spark, folder)
        .events()
        .filter("actor IS NOT NULL")
        .filter(is_located())
    )
    return anchor_points(
        located.selectExpr("event_id", "actor AS user_id", "lat", "lon").distinct()
    )
