"""Test anchor points for users with multiple location clusters, where a local search would converge on the wrong one."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.results import great_circle_km, to_sorted_tuples
from tests.support.tables import MELBOURNE, SYDNEY
from wayfold.functions.batch_geometry import geometric_medians
from wayfold.plans.places.anchors import anchor_points

CENTRE_STRATEGY = st.tuples(
    st.integers(-85, 85), st.sampled_from([-175, -90, 0, 5, 90, 175])
)
CLUSTERS_STRATEGY = st.lists(
    st.tuples(CENTRE_STRATEGY, st.integers(1, 12), st.sampled_from([0, 3e-4, 5])),
    min_size=1,
    max_size=5,
)


def random_points_around(centre, count, jitter_deg):
    rng = random.Random(count)
    return [
        tuple(coord + rng.uniform(-jitter_deg, jitter_deg) for coord in centre)
        for _ in range(count)
    ]


def assert_geometric_median(points, lat, lon, mean_km):
    mean_distances = [
        sum(great_circle_km(candidate, point) for point in points) / len(points)
        for candidate in [(lat, lon), *points]
    ]
    assert abs(mean_km - mean_distances[0]) < 0.001 and mean_km <= 0.006 + 1.005 * min(
        mean_distances[1:]
    )


@settings(deadline=None)
@given(st.lists(CLUSTERS_STRATEGY, min_size=1, max_size=3))
def test_geometric_median_minimizes_mean_distance_within_tolerance(clusters_per_user):
    points_per_user = [
        [point for cluster in clusters for point in random_points_around(*cluster)]
        for clusters in clusters_per_user
    ]
    weighted_points = [
        [{"weight": 1, "lat": lat, "lon": lon} for lat, lon in points]
        for points in points_per_user
    ]
    for points, median in zip(
        points_per_user, geometric_medians(pa.array(weighted_points)).to_pylist()
    ):
        assert_geometric_median(points, **median)


def test_anchor_is_in_cluster_with_highest_total_weight(any_session):
    points = random_points_around(SYDNEY, 24, 3e-4) * 2 + random_points_around(
        MELBOURNE, 56, 3e-4
    )
    events = pa.Table.from_pylist(
        [{"user_id": 1, "lat": lat, "lon": lon} for lat, lon in points]
    )
    ((_, count, *anchor),) = to_sorted_tuples(
        anchor_points(any_session.createDataFrame(events))
    )
    assert count == 104 and great_circle_km(anchor[:2], MELBOURNE) < 25
    assert_geometric_median(points, *anchor)
