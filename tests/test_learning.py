"""Models: accuracy on the held-out final weeks, determinism, and no leakage of future data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import awkward
from tests.support.results import (
    assert_same_rows,
    run_sql_definition,
    to_unit_vector,
    great_circle_km,
    to_sorted_tuples,
)
from tests.support.tables import CITIES, MELBOURNE, PERTH, SYDNEY, message
from wayfold.plans.defaults import CUTOFF_DAY, FORECAST_START
from wayfold.plans.learning.channels import channel_suggestions
from wayfold.plans.learning.clusters import (
    learned_zones,
    mobility_segments,
    write_learned_zones,
)
from wayfold.plans.learning.destinations import next_city_prediction
from wayfold.plans.learning.engagement import contact_prediction, user_lapse_prediction
from wayfold.plans.learning.forecast import forecast_series, zone_activity_forecast
from wayfold.sources.raw import RawLayer


def compute_roc_auc(scores_and_labels):
    positives, negatives = (
        np.sort([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ).mean() / (2 * len(negatives))


def rank_by_frequency(values):
    return [
        value
        for value, _ in sorted(
            Counter(values).items(), key=lambda item: (-item[1], item[0])
        )
    ]


def test_lapse_prediction_meets_auc_threshold(spark, large_tables):
    active_days_query = "SELECT month(date), actor, count(DISTINCT date) FROM result WHERE actor IS NOT NULL GROUP BY ALL"
    monthly_activity = to_sorted_tuples(
        run_sql_definition("flat_events", large_tables, active_days_query)
    )
    active_in_may = {user for month, user, _ in monthly_activity if month == 5}
    rows = to_sorted_tuples(user_lapse_prediction(spark, large_tables))
    assert [row[:2] for row in rows] == [
        row[1:] for row in monthly_activity if row[0] == 4
    ]
    assert (
        compute_roc_auc(
            [(probability, user not in active_in_may) for user, _, probability in rows]
        )
        >= 0.72
    )


def test_contact_prediction_meets_auc_threshold(spark, large_tables):
    contacts = set(
        to_sorted_tuples(run_sql_definition("contact_pairs", large_tables), "u1", "u2")
    )
    candidate_pairs = to_sorted_tuples(
        run_sql_definition("friend_candidates_over_past_log", large_tables),
        "user_left",
        "user_right",
    )
    rows = to_sorted_tuples(contact_prediction(spark, large_tables))
    assert [row[:2] for row in rows] == candidate_pairs
    assert compute_roc_auc([(row[2], row[:2] in contacts) for row in rows]) >= 0.65


def get_validated_suggestions(spark, folder):
    """Validate each user's suggestions and yield (user, suggested channels, popularity baseline)."""
    followed = set(
        to_sorted_tuples(
            run_sql_definition("channel_subscriptions_over_past_log", folder),
            "user_id",
            "channel_id",
        )
    )
    channels_by_popularity = rank_by_frequency(channel for _, channel in followed)
    suggestions_by_user = defaultdict(list)
    for user, *suggestion in to_sorted_tuples(channel_suggestions(spark, folder)):
        suggestions_by_user[user].append(suggestion)
    for user in {user for user, _ in followed}:
        unfollowed = [
            channel
            for channel in channels_by_popularity
            if (user, channel) not in followed
        ]
        ranks, channels, scores = (
            [row[column] for row in suggestions_by_user[user]] for column in range(3)
        )
        assert ranks == list(range(1, len(unfollowed[:10]) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(channels).intersection(unfollowed)) == len(channels)
        yield user, channels, unfollowed[:10]


def test_channel_suggestions_beat_popularity_baseline(spark, large_tables):
    followed = set(
        to_sorted_tuples(
            run_sql_definition("channel_subscriptions", large_tables),
            "user_id",
            "channel_id",
        )
    )
    hits = [
        [
            sum((user, channel) in followed for channel in channels)
            for channels in rankings
        ]
        for user, *rankings in get_validated_suggestions(spark, large_tables)
    ]
    model_hits, baseline_hits = np.sum(hits, axis=0)
    assert model_hits >= 1.5 * baseline_hits


def test_suggests_all_remaining_channels_when_fewer_than_limit(cramped, awkward_tables):
    lengths = {
        len(channels)
        for _, channels, _ in get_validated_suggestions(cramped, awkward_tables)
    }
    assert min(lengths) < max(lengths) == 10


def test_next_city_prediction_beats_most_frequent_destination_baseline(
    spark, large_tables
):
    current_cities = dict(
        to_sorted_tuples(
            run_sql_definition("current_city_over_past_log", large_tables),
            "user_id",
            "act_city",
        )
    )
    moves = to_sorted_tuples(
        run_sql_definition("city_changes_over_past_log", large_tables),
        "prev_city",
        "city",
    )
    top_destinations = {
        origin: city
        for origin, city in reversed(
            rank_by_frequency(move for move in moves if None not in move)
        )
    }
    holdout_query = f"SELECT message_from, datetime, event_id, city FROM result WHERE date >= '{CUTOFF_DAY}'"
    latest_first = reversed(
        to_sorted_tuples(
            run_sql_definition("zoned_events", large_tables, holdout_query)
        )
    )
    labels = {
        user: city
        for user, _, _, city in latest_first
        if current_cities.get(user, city) != city
    }

    rows = to_sorted_tuples(next_city_prediction(spark, large_tables))
    assert [row[:2] for row in rows] == list(current_cities.items())
    assert all(
        city not in (origin, None) and 0 <= probability <= 1
        for _, origin, city, probability in rows
    )
    predictions = [
        (labels[user], city, top_destinations.get(origin))
        for user, origin, city, _ in rows
        if user in labels
    ]
    assert (
        np.mean(
            [
                (label == predicted) - (label == baseline)
                for label, predicted, baseline in predictions
            ]
        )
        >= 0.05
    )


@pytest.mark.parametrize(
    ("cities", "expected"), [(CITIES[:1], None), (CITIES[:2], "Melbourne")]
)
def test_predicts_next_city_whenever_another_city_exists(
    spark, folder_of, cities, expected
):
    folder = folder_of(message(1, "2022-04-20", SYDNEY), cities=cities)
    assert to_sorted_tuples(
        next_city_prediction(spark, folder), "current_city", "next_city"
    ) == [("Sydney", expected)]


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    actuals = Counter(
        {
            (zone, day): users
            for zone, day, users in to_sorted_tuples(
                run_sql_definition("daily_active_users", large_tables)
            )
        }
    )
    zones = sorted({zone for zone, day in actuals if day < FORECAST_START})
    rows = to_sorted_tuples(zone_activity_forecast(spark, large_tables))
    assert [(zone, day, naive) for zone, day, _, naive in rows] == [
        (
            zone,
            FORECAST_START + timedelta(offset),
            actuals[zone, FORECAST_START + timedelta(offset % 7 - 7)],
        )
        for zone in zones
        for offset in range(14)
    ]
    model_error, naive_error = np.abs(
        [np.subtract(row[2:], actuals[row[:2]]) for row in rows]
    ).sum(axis=0)
    assert min(row[2] for row in rows) >= 0 and model_error <= 0.95 * naive_error


def test_trend_uses_earliest_days_and_is_negligible_for_short_series():
    flat_series = dict.fromkeys(range(-150, 0), 100)
    assert forecast_series(flat_series, 7) == pytest.approx([100] * 7)
    assert (
        min(forecast_series(flat_series | dict.fromkeys(range(-150, -143), 1), 7)) > 101
    )
    assert sum(
        forecast_series({day: 100 + 10 * day for day in range(-7, 0)}, 7)
    ) == pytest.approx(420, rel=0.03)


def squared_spread(points, centre=None):
    """Return the sum of squared chord distances (km^2) to `centre`, which defaults to the spherical centroid."""
    vectors = np.array([to_unit_vector(point) for point in points])
    centre_vector = (
        vectors.sum(axis=0) if centre is None else np.array(to_unit_vector(centre))
    )
    return (
        6371**2 * ((vectors - centre_vector / np.linalg.norm(centre_vector)) ** 2).sum()
    )


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_learned_zones_are_compact_and_stored_as_city_file(
    request, spark, tables, output
):
    folder = request.getfixturevalue(tables)
    positions = {
        user: position
        for user, *position in to_sorted_tuples(
            run_sql_definition("last_positions", folder), "user_id", "lat", "lon"
        )
    }
    rows = to_sorted_tuples(
        write_learned_zones(RawLayer.in_folder(spark, folder), output)
    )
    stored_df = RawLayer(spark, cities_path=output).cities()
    centres = {
        int(zone): centre
        for zone, *centre in to_sorted_tuples(stored_df, "zone_id", "lat", "lon")
    }
    assert [row[0] for row in rows] == list(positions) and centres.keys() <= set(
        range(25)
    )

    points_by_zone = defaultdict(list)
    for user, zone, lat, lon, distance_km in rows:
        points_by_zone[zone].append(positions[user])
        assert [lat, lon] == centres[zone]
        assert distance_km == pytest.approx(
            min(
                great_circle_km(positions[user], centre) for centre in centres.values()
            ),
            abs=1e-6,
        )
    cost = sum(
        squared_spread(points, centres[zone]) for zone, points in points_by_zone.items()
    )
    assert len(points_by_zone) >= 20 and cost <= squared_spread(positions.values()) / 4
    assert (
        cost - sum(map(squared_spread, points_by_zone.values())) <= 0.02 * cost + 0.001
    )


def test_segments_separate_settled_users_commuters_and_movers(spark, folder_of):
    weeks = [str(date(2022, 1, 1) + timedelta(weeks=week)) for week in range(12)]
    trajectories = (
        [[SYDNEY] * 12] * 10
        + [[SYDNEY, MELBOURNE] * 6] * 6
        + [[SYDNEY] * 6 + [PERTH] * 6] * 4
    )
    events = [
        message(user, day, city)
        for user, trajectory in enumerate(trajectories)
        for day, city in zip(weeks, trajectory)
    ]
    segments_df = mobility_segments(
        spark, folder_of(*events, *events[:5], message(99, weeks[0])), count=3
    )
    assert to_sorted_tuples(segments_df, "kind", "users", "user_share") == [
        ("commuters", 6, 0.3),
        ("movers", 4, 0.2),
        ("settled", 10, 0.5),
    ]


@pytest.mark.parametrize(
    ("model", "cut_day"),
    [
        (user_lapse_prediction, CUTOFF_DAY),
        (contact_prediction, CUTOFF_DAY),
        (channel_suggestions, CUTOFF_DAY),
        (next_city_prediction, CUTOFF_DAY),
        (zone_activity_forecast, FORECAST_START),
        (learned_zones, date.max),
        (mobility_segments, date.max),
    ],
)
def test_models_ignore_future_data_row_order_and_duplicates(
    spark, awkward_data, awkward_tables, folder_of, model, cut_day
):
    past_events = [
        event for event in reversed(awkward_data.events) if event["date"] < cut_day
    ]
    expected = model(spark, awkward_tables).toArrow()
    assert len(expected)
    assert_same_rows(
        model(spark, folder_of(*past_events, *past_events[::3], cities=awkward.CITIES)),
        expected,
    )
