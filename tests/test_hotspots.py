"""Tests for density-based clustering against brute-force DBSCAN and on a cluster too large to brute-force."""

import random

import pyarrow as pa
import pytest

from tests.support.results import great_circle_km, to_sorted_tuples
from wayfold.plans.places.hotspots import density_clusters


def brute_force_dbscan(points, radius_km, min_neighbours):
    neighbourhoods = [
        {
            n
            for n, other in enumerate(points)
            if great_circle_km(point, other) <= radius_km
        }
        for point in points
    ]
    core_points, cluster_ids = {
        n
        for n, neighbours in enumerate(neighbourhoods)
        if len(neighbours) > min_neighbours
    }, {}
    for seed in sorted(core_points):
        frontier = {seed} - cluster_ids.keys()
        while frontier:
            cluster_ids |= dict.fromkeys(frontier, seed)
            frontier = (
                set().union(*(neighbourhoods[n] for n in frontier & core_points))
                - cluster_ids.keys()
            )
    roles = [
        "core" if n in core_points else "border" if n in cluster_ids else "noise"
        for n in range(len(points))
    ]
    return [
        (n, len(neighbourhoods[n]) - 1, role, cluster_ids.get(n))
        for n, role in enumerate(roles)
    ]


@pytest.mark.parametrize(("radius_km", "min_neighbours"), [(0.5, 4), (1.5, 9)])
def test_mixed_density_clusters_match_brute_force_across_antimeridian(
    cramped, radius_km, min_neighbours
):
    rng = random.Random(5)
    points = [
        (rng.gauss(lat, stddev), (rng.gauss(180, stddev) + 180) % 360 - 180)
        for lat, stddev in rng.choices(
            [(0, 0.003), (0.02, 0.001), (0.1, 0.004), (0.05, 0.03)], k=400
        )
    ]
    points += points[:20]
    users_df = cramped.createDataFrame(
        pa.table([range(len(points)), *zip(*points)], ["user_id", "lat", "lon"])
    )
    expected = brute_force_dbscan(points, radius_km, min_neighbours)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        to_sorted_tuples(density_clusters(users_df, radius_km, min_neighbours))
        == expected
    )


def test_dense_cluster_avoids_pairwise_comparison(spark):
    """Every user has distinct coordinates, so a pairwise comparison would produce eight billion rows."""
    coordinate_exprs = (
        "-33.85D + id DIV 300 * 5e-6 AS lat",
        "151.06D + id % 300 * 5e-6 AS lon",
    )
    result_df = density_clusters(
        spark.range(90_000).selectExpr("id AS user_id", *coordinate_exprs)
    )
    assert to_sorted_tuples(
        result_df.groupBy("neighbours", "role", "cluster_id").count()
    ) == [(89_999, "core", 0, 90_000)]
