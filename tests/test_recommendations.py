"""Friend recommendation rules. Each case uses its own channel, so cases can share a location."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from tests.support.results import to_unit_vector, to_sorted_tuples
from tests.support.tables import (
    DARWIN,
    PERTH,
    SYDNEY,
    message,
    north_of,
    subscription,
    write_tables,
)
from wayfold.operators import pair_counts
from wayfold.operators.pair_counts import count_nearby_pairs
from wayfold.plans.marts.friends import write_recommendations
from wayfold.sources.raw import RawLayer


def co_subscribers(user, left_position, right_position):
    return [
        subscription(user, channel=user),
        subscription(user + 1, channel=user),
        message(user, "2022-03-01 00:00", left_position),
        message(user + 1, "2022-03-01 05:00", right_position),
    ]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    events = [
        *co_subscribers(10, PERTH, north_of(PERTH, 0.999)),
        *co_subscribers(20, PERTH, north_of(PERTH, 1.001)),
        *co_subscribers(30, SYDNEY, SYDNEY),
        message(31, "2022-01-01", to=30),
        *co_subscribers(40, SYDNEY, SYDNEY),
        subscription(40, channel=1),
        subscription(41, channel=1),
        message(40, "2022-04-01", to=40),
        *co_subscribers(50, SYDNEY, SYDNEY),
        message(50, "2022-04-01", (SYDNEY[0], None)),
        *co_subscribers(60, (-17.0, 179.999), (-17.0, -179.999)),
        *co_subscribers(70, (-89.999, 10.0), (-89.999, -170.0)),
        *co_subscribers(80, DARWIN, DARWIN),
    ]
    raw = RawLayer.in_folder(
        spark, write_tables(tmp_path_factory.mktemp("raw"), events)
    )
    return write_recommendations(raw, str(tmp_path_factory.mktemp("mart"))).toArrow()


@pytest.mark.parametrize(
    ("user", "rows"),
    [
        pytest.param(10, 1, id="just within the radius"),
        pytest.param(20, 0, id="just beyond the radius"),
        pytest.param(30, 0, id="the greater id wrote to the smaller"),
        pytest.param(
            40, 1, id="two shared channels and a later note to self without position"
        ),
        pytest.param(50, 0, id="the last message lacks its longitude"),
        pytest.param(60, 1, id="across longitude 180"),
        pytest.param(70, 1, id="across the pole"),
    ],
)
def test_recommends_only_eligible_pairs(stored, user, rows):
    assert [
        pair
        for pair in to_sorted_tuples(stored, "user_left", "user_right")
        if user in pair
    ] == [(user, user + 1)] * rows


def test_zone_and_local_time_come_from_major_city_of_left_user(stored):
    rows = to_sorted_tuples(stored, "user_left", "zone_id", "local_time")
    assert (10, "3", datetime(2022, 3, 1, 8)) in rows
    assert (80, "4", datetime(2022, 3, 1, 11)) in rows


def test_stored_rows_share_one_processing_timestamp(stored):
    assert stored.column_names == [
        "user_left",
        "user_right",
        "processed_dttm",
        "zone_id",
        "local_time",
    ]
    assert len(stored["processed_dttm"].drop_null().unique()) == 1


def test_radius_is_configurable(raw_of, output):
    raw = raw_of(*co_subscribers(1, PERTH, north_of(PERTH, 40)))
    assert write_recommendations(raw, output, radius_km=50).count() == 1
    assert write_recommendations(raw, output, radius_km=30).count() == 0


def test_counts_colocated_pairs_without_enumerating_them(spark):
    """Enumeration would produce 20 billion rows. The one user in the other zone is on both sides of the pairs by id."""
    num_colocated = 200_000
    position_exprs = "if(id = 10, 0.001D, 0D) AS lat", "if(id = 10, 0.001D, 0D) AS lon"
    users_df = spark.range(num_colocated + 1).selectExpr(
        "id AS user_id", *position_exprs, "if(id = 10, 'b', 'a') AS zone_id"
    )
    assert to_sorted_tuples(count_nearby_pairs(users_df)) == [
        ("a", num_colocated * (num_colocated - 1) // 2 + 10),
        ("b", num_colocated - 10),
    ]


def test_jittered_clusters_across_zone_boundary_need_few_group_comparisons(
    spark, monkeypatch
):
    rng, num_users = np.random.default_rng(0), 4000
    centres = np.array([north_of(PERTH, km) for km in (0, 0.6, 0.99, 0.3)])[
        np.arange(num_users) % 4
    ]
    lats, lons = (centres + rng.normal(0, 0.0003, (num_users, 2))).T
    zones = np.where(lats > north_of(PERTH, 0.3)[0], "north", "south")
    vectors = np.array([to_unit_vector(point) for point in zip(lats, lons)])
    neighbour_counts = [
        (
            np.linalg.norm(vectors[user + 1 :] - vectors[user], axis=1)
            <= 2 * np.sin(0.5 / 6371)
        ).sum()
        for user in range(num_users)
    ]
    comparison_counts = []
    original_judge = pair_counts._judge

    def record_comparisons(pairs_df, radius_km):
        comparison_counts.append(pairs_df.count())
        return original_judge(pairs_df, radius_km)

    monkeypatch.setattr(pair_counts, "_judge", record_comparisons)
    users_df = spark.createDataFrame(
        pa.table(
            {"user_id": range(num_users), "lat": lats, "lon": lons, "zone_id": zones}
        )
    )
    assert to_sorted_tuples(count_nearby_pairs(users_df)) == [
        (zone, np.dot(neighbour_counts, zones == zone)) for zone in ("north", "south")
    ]
    assert sum(comparison_counts) < sum(neighbour_counts) / 10
