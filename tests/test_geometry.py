"""Tests for distances, zone assignment, distance joins and nearest neighbours against brute force on global points."""

import itertools
import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.results import great_circle_km, to_sorted_tuples
from wayfold.functions.batch_geometry import with_closest_sites
from wayfold.functions.geo import haversine_km
from wayfold.limits import Limit
from wayfold.operators.nearest import with_nearest_sites
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.zones import ZoneIndex


def random_points(seed, size):
    """Generate points worldwide, including duplicates and clusters at the poles, on the antimeridian and in a city."""
    rng = random.Random(seed)
    poles = [(89.99, 0, 0.01, 180), (-89.99, 0, 0.01, 180)]
    areas = [(0, 0, 90, 180), *poles, (10, 180, 0.02, 0.02), (-34, 151, 0.02, 0.02)]
    points = [
        (
            lat + rng.uniform(-lat_delta, lat_delta),
            (lon + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180,
        )
        for lat, lon, lat_delta, lon_delta in rng.choices(areas, k=size)
    ]
    return [
        *points,
        *points[:1] * 9,
        (90.0, 0.0),
        (-90.0, 0.0),
        (10.0, 180.0),
        (10.001, -180.0),
        (0.0, 0.0),
    ]


def make_points_table(points, id_column="id"):
    return pa.table(
        {
            id_column: range(len(points)),
            "lat": [p[0] for p in points],
            "lon": [p[1] for p in points],
        }
    )


def brute_force_nearest(point, sites, count):
    return sorted(
        range(len(sites)), key=lambda site_id: great_circle_km(point, sites[site_id])
    )[:count]


def test_haversine_matches_vector_formula_including_antipodes(spark):
    points = random_points(1, 100)
    pairs = [
        *zip(points, reversed(points)),
        *((p, (-p[0], p[1] - math.copysign(180, p[1]))) for p in points),
    ]
    pairs_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip("abcd", (*start, *end))) for start, end in pairs]
        )
    )
    for lat1, lon1, lat2, lon2, km in pairs_df.withColumn(
        "km", haversine_km(*"abcd")
    ).collect():
        assert km == pytest.approx(
            great_circle_km((lat1, lon1), (lat2, lon2)), rel=1e-7, abs=1e-9
        )


@pytest.mark.parametrize("listed_cities", [1000, 5])
@pytest.mark.parametrize(
    "cities",
    [
        random_points(2, 150),
        [(-34.0, 151.0), (-34.0, 151.01), (-12.0, 131.0)],
        [(90.0, 180.0)],
    ],
)
def test_assigns_each_point_to_nearest_city(spark, cities, listed_cities):
    session = spark.newSession()
    points = random_points(3, 1500)
    session.conf.set(Limit.LISTED_CITIES.setting, listed_cities)
    zone_index = ZoneIndex(
        session.createDataFrame(make_points_table(cities, "zone_id"))
    )
    actual = to_sorted_tuples(
        zone_index.assign(session.createDataFrame(make_points_table(points))),
        "id",
        "zone_id",
    )
    assert actual == [
        (point_id, *brute_force_nearest(point, cities, 1))
        for point_id, point in enumerate(points)
    ]


def test_ties_break_by_lexicographic_id_and_invalid_points_are_unassigned(spark):
    cities_df = spark.createDataFrame(
        pa.table({"zone_id": ["9", "10"], "lat": [10.0, 10.0], "lon": [19.0, 21.0]})
    )
    invalid_points = [(math.nan, 0.0), (0.0, None), (90.1, 0.0), (0.0, -math.inf)]
    points_df = spark.createDataFrame(
        make_points_table([(10.0, 20.0), *invalid_points])
    )
    assert to_sorted_tuples(
        ZoneIndex(cities_df).assign(points_df), "id", "zone_id"
    ) == [(0, "10")]
    assert to_sorted_tuples(ZoneIndex(cities_df).unassigned(points_df), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert ZoneIndex(cities_df.limit(0)).assign(points_df).count() == 0
    assert ZoneIndex(cities_df.limit(0)).unassigned(points_df).count() == 5


@pytest.mark.parametrize("radius_km", [0, 0.3, 1, 700, 9000, 25_000])
def test_distance_join_returns_each_pair_once(any_session, radius_km):
    points = random_points(4, 200)
    df = any_session.createDataFrame(make_points_table(points))
    result_df = join_within_radius(df, df, radius_km, where="a.id < b.id").selectExpr(
        "a.id AS one", "b.id AS other"
    )
    all_pairs = itertools.combinations(range(len(points)), 2)
    assert to_sorted_tuples(result_df) == [
        (a, b)
        for a, b in all_pairs
        if great_circle_km(points[a], points[b]) <= radius_km
    ]


def test_distance_join_applies_equality_and_inequality_conditions(any_session):
    points = random_points(5, 300)
    df = any_session.createDataFrame(make_points_table(points)).selectExpr(
        "*", "id % 2 AS side", "greatest(id, 200) AS owner"
    )
    result_df = join_within_radius(
        df, df, 2, same=["side"], different="owner"
    ).selectExpr("a.id AS one", "b.id AS other")
    assert to_sorted_tuples(result_df) == [
        (a, b)
        for a, b in itertools.permutations(range(len(points)), 2)
        if a % 2 == b % 2
        and max(a, 200) != max(b, 200)
        and great_circle_km(points[a], points[b]) <= 2
    ]


@pytest.mark.parametrize("radius_km", [-1, math.nan])
def test_distance_join_rejects_invalid_radius(spark, radius_km):
    with pytest.raises(ValueError):
        join_within_radius(spark.range(0), spark.range(0), radius_km)


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_match_brute_force(any_session, count):
    points = random_points(6, 300)
    sites = random_points(7, 200)
    dfs = (
        any_session.createDataFrame(make_points_table(rows)) for rows in (points, sites)
    )
    actual = to_sorted_tuples(
        with_nearest_sites(*dfs, "id", count).select("id", "nearest.site_id")
    )
    assert actual == [
        (point_id, brute_force_nearest(point, sites, count))
        for point_id, point in enumerate(points)
    ]


def test_chunked_nearest_search_matches_brute_force():
    points = random_points(8, 3000)
    sites = random_points(9, 700)
    actual = with_closest_sites(
        make_points_table(points), make_points_table(sites, "site_id"), 2
    )["nearest"].to_pylist()
    for point, nearest in list(zip(points, actual))[::10]:
        assert [site["site_id"] for site in nearest] == brute_force_nearest(
            point, sites, 2
        )


POINTS_STRATEGY = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=12
)


@given(POINTS_STRATEGY, POINTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None, derandomize=True, database=None)
def test_local_nearest_search_returns_smallest_distances(points, sites, count):
    actual = with_closest_sites(
        make_points_table(points), make_points_table(sites, "site_id"), count
    )["nearest"].to_pylist()
    for point, nearest in zip(points, actual):
        expected = sorted(great_circle_km(point, site) for site in sites)[:count]
        assert [site["distance_km"] for site in nearest] == pytest.approx(
            expected, rel=1e-7, abs=1e-8
        )
