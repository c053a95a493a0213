"""Tests that approximate results stay within their stated error bounds on large and edge-case datasets."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support.results import (
    assert_same_rows,
    run_sql_definition,
    great_circle_km,
    to_sorted_tuples,
)
from tests.support.tables import SYDNEY, message
from wayfold.plans.places.anchors import user_anchor_point
from wayfold.plans.places.footprints import approx_similar_footprints
from wayfold.plans.sketches import audiences
from wayfold.plans.sketches.positions import (
    approx_busiest_cells,
    approx_distance_quantiles,
)
from wayfold.sources.events import DateRange


@pytest.fixture(scope="module", params=["large_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def zoned(folder):
    columns = "zone_id, actor, date, week, month, lat, lon, distance_km"
    return run_sql_definition(
        "zoned_events", folder, f"SELECT {columns} FROM result"
    ).to_pylist()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def assert_errors_within_bounds(errors_and_sizes, p95_bound, max_bound):
    """Check the p95 and maximum errors. Each bound is a (relative, absolute) tolerance pair; the looser one applies."""
    assert all(
        abs(error) <= max(max_bound[0] * size, max_bound[1])
        for error, size in errors_and_sizes
    )
    within_bound = [
        abs(error) <= max(p95_bound[0] * size, p95_bound[1])
        for error, size in errors_and_sizes
    ]
    assert sum(within_bound) >= 0.95 * len(within_bound) > 0


def test_active_users(spark, folder, zoned):
    period_cols = {"day": "date", "week": "week", "month": "month"}
    users = group_by_key(
        ((e["zone_id"], period, e[col]), e["actor"])
        for e in zoned
        for period, col in period_cols.items()
    )
    estimates = {
        row[:3]: row[3]
        for row in to_sorted_tuples(audiences.approx_zone_active_users(spark, folder))
    }
    assert estimates.keys() == users.keys()
    exact = {key: len(set(actors)) for key, actors in users.items()}
    assert_errors_within_bounds(
        [(estimates[key] - size, size) for key, size in exact.items()],
        (0.05, 2),
        (0.15, 3),
    )


def test_stored_daily_sketches_are_mergeable(raw_of, output):
    raw = raw_of(
        *(
            message(user, f"2022-03-0{day}", SYDNEY)
            for day in (1, 2)
            for user in (day, 9)
        )
    )
    for day in (1, 2, 2):
        sketches_df = audiences.write_daily_sketches(
            raw, output, DateRange.only(date(2022, 3, day))
        )
    estimates_df = audiences.active_users_by_period(sketches_df)
    assert to_sorted_tuples(estimates_df, "period", "users") == [
        ("day", 2),
        ("day", 2),
        ("month", 3),
        ("week", 3),
    ]


def test_zone_overlap(spark, folder, zoned):
    users = {
        zone: set(actors)
        for zone, actors in group_by_key(
            (e["zone_id"], e["actor"]) for e in zoned
        ).items()
    }
    centres = {
        zone: centre
        for zone, *centre in to_sorted_tuples(
            run_sql_definition("parsed_cities", folder), "zone_id", "lat", "lon"
        )
    }
    rows = to_sorted_tuples(audiences.approx_zone_overlap(spark, folder))
    assert [row[:2] for row in rows] == list(itertools.combinations(sorted(users), 2))
    assert [km for *_, km, _ in rows] == pytest.approx(
        [great_circle_km(centres[a], centres[b]) for a, b, *_ in rows]
    )
    errors = [
        (overlap - len(users[a] & users[b]), len(users[a] | users[b]))
        for a, b, _, overlap in rows
    ]
    assert_errors_within_bounds(errors, (0.02, 2), (0.06, 3))


def test_channel_reach(spark, folder):
    followers = group_by_key(
        to_sorted_tuples(
            run_sql_definition("channel_subscriptions", folder), "channel_id", "user_id"
        )
    )
    contacts = group_by_key(
        to_sorted_tuples(
            run_sql_definition("contact_lists", folder), "user_id", "contact_id"
        )
    )
    exact = {
        channel: len(set(users).union(*(contacts[u] for u in users)))
        for channel, users in followers.items()
    }
    rows = to_sorted_tuples(audiences.approx_channel_reach(spark, folder))
    assert [row[:2] for row in rows] == [
        (channel, len(users)) for channel, users in followers.items()
    ]
    assert all(reach >= subscribers for _, subscribers, reach in rows)
    assert_errors_within_bounds(
        [(reach - exact[channel], exact[channel]) for channel, _, reach in rows],
        (0.05, 2),
        (0.15, 5),
    )


def test_distance_quantiles(spark, folder, zoned):
    distances = group_by_key(
        sorted(((e["zone_id"], e["month"]), e["distance_km"]) for e in zoned)
    )
    rows = to_sorted_tuples(approx_distance_quantiles(spark, folder))
    assert [row[:3] for row in rows] == [
        (*key, len(values)) for key, values in distances.items()
    ]
    for zone, month, size, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.002) * size), 1)
            high = min(math.ceil((quantile + 0.002) * size) + 1, size)
            assert (
                distances[zone, month][low - 1] - 1e-8
                <= estimate
                <= distances[zone, month][high - 1] + 1e-8
            )


def test_busiest_cells(spark, folder):
    query_with_duplicates = """SELECT month, floor(result.lat * 10)::INT AS y, floor(result.lon * 10)::INT AS x
                      FROM result JOIN geo_events USING (event_id) WHERE located"""
    cell_counts = Counter(
        to_sorted_tuples(
            run_sql_definition("flat_events", folder, query_with_duplicates)
        )
    )
    month_counts = Counter(month for month, *_ in cell_counts.elements())
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(approx_busiest_cells(spark, folder))
    }
    assert estimates.keys() >= {
        cell
        for cell, count in cell_counts.items()
        if count >= 0.005 * month_counts[cell[0]]
    }
    for cell, (estimate, month_rows) in estimates.items():
        assert month_rows == month_counts[cell[0]]
        assert (
            cell_counts[cell] >= 0.004 * month_rows
            and abs(estimate - cell_counts[cell]) <= 0.001 * month_rows
        )


def test_approx_similar_footprints_match_exact_pairs(spark, folder):
    assert_same_rows(
        approx_similar_footprints(spark, folder),
        run_sql_definition("similar_footprints", folder),
    )


@pytest.mark.parametrize(
    ("session", "tables"),
    [
        ("spark", "sample_tables"),
        ("spark", "awkward_tables"),
        ("cramped", "awkward_tables"),
    ],
)
def test_anchor_mean_distance_is_no_worse_than_medoid(request, session, tables):
    session = request.getfixturevalue(session)
    folder = request.getfixturevalue(tables)
    located_events = run_sql_definition(
        "flat_events",
        folder,
        "SELECT actor, lat, lon FROM result WHERE located AND actor IS NOT NULL",
    )
    positions = group_by_key(
        (user, (lat, lon)) for user, lat, lon in to_sorted_tuples(located_events)
    )
    rows = to_sorted_tuples(user_anchor_point(session, folder))
    assert [row[:2] for row in rows] == [
        (user, len(points)) for user, points in positions.items()
    ]
    for user, event_count, lat, lon, mean_km in rows:
        point_counts = Counter(positions[user])
        mean_distances = [
            sum(
                great_circle_km(candidate, point) * n
                for point, n in point_counts.items()
            )
            / event_count
            for candidate in [(lat, lon), *point_counts]
        ]
        assert mean_km == pytest.approx(mean_distances[0], abs=1e-6)
        assert mean_km <= 0.01 + 1.01 * min(mean_distances[1:])
