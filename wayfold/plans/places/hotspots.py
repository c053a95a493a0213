"""Detect hotspots of arbitrary shape with density-based clustering (DBSCAN; Ester et al., 1996).

Users are first grouped into micro-clusters (the `huddle` column). All users in a cube with a side of half the radius
are neighbours, so a dense enough cube forms one micro-cluster of core users; elsewhere each location forms its own.
The number of micro-clusters near a location is bounded regardless of density, and point-to-point distances are only
needed for those that straddle its search radius.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wayfold.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    latitude_sql,
    longitude_sql,
    unit_vector,
)
from wayfold.operators import social
from wayfold.operators.graph import connected_components
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.skew import two_sided_salted_join
from wayfold.operators.totals import sum_by_key
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

_LOCATION_COLUMNS = ["lat", "lon"]

# Micro-clusters this close to the search boundary are checked point by point, so rounding cannot affect the result.
_MARGIN_KM = 1e-6


def density_clusters(
    positions: DataFrame, radius_km: float = 0.5, min_neighbours: int = 4
) -> DataFrame:
    """Return each user's neighbour count, role ('core', 'border' or 'noise') and cluster id (a core user's id)."""
    if not radius_km > 0:
        raise ValueError(f"the radius must be positive: {radius_km}")
    users = materialize(positions.select("user_id", *_LOCATION_COLUMNS))
    adjacency = materialize(
        _count_neighbours_by_micro_cluster(
            materialize(_build_micro_clusters(users, radius_km, min_neighbours)),
            radius_km,
        )
    )

    neighbours = expr("sum(users) - 1 AS neighbours")
    is_core = f"neighbours >= {min_neighbours}"
    cores = (
        adjacency.groupBy(*_LOCATION_COLUMNS, "huddle")
        .agg(neighbours)
        .filter(is_core)
        .select("huddle")
        .distinct()
    )
    clusters = materialize(_assign_cluster_ids(adjacency, materialize(cores)))
    labelled = materialize(
        adjacency.join(clusters.toDF("other", "cluster_id"), "other", "left")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(neighbours, expr("min(cluster_id) AS cluster_id"))
    )
    role = f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END"
    return users.join(labelled, _LOCATION_COLUMNS).selectExpr(
        "user_id", "neighbours", f"{role} AS role", "cluster_id"
    )


def _build_micro_clusters(
    users: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return each location's user count, and its micro-cluster's `centre` and id (`huddle`, the smallest user id)."""
    half_chord = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    cube_key = ", ".join(f"floor({axis} / {half_chord}D)" for axis in "xyz")
    binned_users = users.withColumns(unit_vector()).selectExpr(
        "*", f"struct({cube_key}) AS cube"
    )
    x, y, z = (f"sum({axis})" for axis in "xyz")
    cubes = binned_users.groupBy("cube").agg(
        expr("count(*) AS cube_users"),
        expr("min(user_id) AS first_user"),
        expr(
            f"struct({latitude_sql(x, y, z)} AS lat, {longitude_sql(x, y)} AS lon) AS middle"
        ),
    )
    return (
        binned_users.join(
            materialize(cubes.filter(f"cube_users > {min_neighbours}")), "cube", "left"
        )
        .groupBy(
            *_LOCATION_COLUMNS, expr("coalesce(middle, struct(lat, lon)) AS centre")
        )
        .agg(
            expr("count(*) AS users"),
            expr("min(coalesce(first_user, user_id)) AS huddle"),
        )
    )


def _count_neighbours_by_micro_cluster(
    locations: DataFrame, radius_km: float
) -> DataFrame:
    """Count the users within the radius of each location per micro-cluster (`other`), including its own (`huddle`)."""
    extent = F.max(haversine_km("lat", "lon", "centre.lat", "centre.lon")) + _MARGIN_KM
    micro_clusters = locations.groupBy("huddle", "centre").agg(
        expr("sum(users) AS users"), extent.alias("extent_km")
    )
    centres = materialize(
        micro_clusters.selectExpr("huddle", "centre.*", "users", "extent_km")
    )
    # A micro-cluster extends at most one radius from its centre, so searching twice the radius is sufficient.
    overlaps = materialize(
        join_within_radius(
            locations.select(*_LOCATION_COLUMNS, "huddle"), centres, 2 * radius_km
        )
        .filter(f"distance_km - b.extent_km <= {radius_km}D")
        .selectExpr(
            "a.*",
            "b.huddle AS other",
            "b.users",
            f"distance_km + b.extent_km <= {radius_km}D AS whole",
        )
    )
    members = locations.selectExpr(
        "huddle AS other", "lat AS other_lat", "lon AS other_lon", "users"
    )
    partial_matches = two_sided_salted_join(
        members, overlaps.filter("NOT whole").drop("users"), ["other"]
    ).filter(haversine_km("lat", "lon", "other_lat", "other_lon") <= radius_km)
    keys = [*_LOCATION_COLUMNS, "huddle", "other"]
    return sum_by_key(
        [
            df.select(*keys, "users")
            for df in (overlaps.filter("whole"), partial_matches)
        ],
        keys,
    )


def _assign_cluster_ids(adjacency: DataFrame, cores: DataFrame) -> DataFrame:
    """Merge adjacent core micro-clusters into connected components and return `huddle, cluster_id`."""
    edges = adjacency.filter("huddle < other").select("huddle", "other").distinct()
    core_edges = edges.join(cores, "huddle", "left_semi").join(
        cores.toDF("other"), "other", "left_semi"
    )
    components = connected_components(core_edges).withColumnRenamed("node", "huddle")
    return cores.join(components, "huddle", "left").selectExpr(
        "huddle", "coalesce(group_id, huddle) AS cluster_id"
    )


def location_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find hotspots by clustering users' last known positions, without using a city or place directory.

    Returns one row per geolocated user, with their `role` and cluster id, which is null for noise.
    """
    return density_clusters(
        social.last_positions(RawLayer.in_folder(spark, folder).events())
    )
