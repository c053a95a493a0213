"""Predict the next city that each user will visit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, when

from wayfold.operators import trails
from wayfold.operators.models import fit_logistic_regression
from wayfold.operators.ranking import first_per_group, last_per_group
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.defaults import CUTOFF_DAY
from wayfold.plans.learning.history import EventHistory
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

_EVENT_ORDER = ["datetime", "event_id"]
_FEATURES = (
    "if(visits > 0, 1, 0)",
    "log1p(visits)",
    "log1p(messages)",
    "messages / all_messages",
    "log1p(own_moves)",
    "came_from",
    "freshness / 1e6",
    "common_share",
    "ln(common_share + 0.01)",
)


def build_destination_candidates(history: EventHistory, zones: ZoneIndex) -> DataFrame:
    """Build one candidate row per user and distinct city name in the directory.

    The features are the user's visits and messages in that city, their transitions to it from their `current_city`,
    whether it was their previous city, the recency of their visits, and its share of all users' transitions out of
    the current city.
    """
    city_stats = materialize(_visited_city_stats(history, zones))
    users = city_stats.groupBy("user_id").agg(
        expr("max_by(city, stay_no) AS current_city"),
        expr("max(stay_no) AS last_stay"),
        expr("sum(messages) AS all_messages"),
    )
    users = materialize(users)
    transition_shares = materialize(_transition_shares(city_stats))

    user_columns = ["user_id", "current_city", "all_messages"]
    visit_features = city_stats.join(users, "user_id").selectExpr(
        *user_columns,
        "city",
        "visits",
        "messages",
        "freshness",
        "if(origin = current_city, visits, 0) AS own_moves",
        "if(stay_no = last_stay - 1, 1, 0) AS came_from",
    )
    city_names = zones.cities.agg(collect_set("city")).scalar()
    user_city_pairs = users.withColumn("names", city_names).selectExpr(
        *user_columns, "explode(names) AS city"
    )
    candidates = sum_by_key([visit_features, user_city_pairs], [*user_columns, "city"])
    return candidates.join(transition_shares, ["current_city", "city"], "left").fillna(
        0, ["common_share"]
    )


def _visited_city_stats(history: EventHistory, zones: ZoneIndex) -> DataFrame:
    """Aggregate each user's stays by `city` and `origin`, the city of the previous stay."""
    stays = materialize(trails.stays(trails.zoned_messages(history.events, zones)))
    origins = stays.selectExpr("user_id", "stay_no + 1 AS stay_no", "city AS origin")
    # Use integer millionths so that the sum doesn't depend on aggregation order.
    recency_sql = f"floor(1e6 * exp(datediff(end_date, DATE '{history.cut_day}') / 30))"
    return (
        stays.join(origins, ["user_id", "stay_no"], "left")
        .groupBy("user_id", "origin", "city")
        .agg(
            expr("count(*) AS visits"),
            expr("sum(messages) AS messages"),
            expr("max(stay_no) AS stay_no"),
            expr(f"sum({recency_sql}) AS freshness"),
        )
    )


def _transition_shares(city_stats: DataFrame) -> DataFrame:
    """Compute each destination's smoothed share of all users' transitions out of each origin city."""
    transitions = sum_by_key(
        [city_stats.filter("origin != city").select("origin", "city", "visits")],
        ["origin", "city"],
    )
    share_sql = "visits / (1 + sum(visits) OVER (PARTITION BY origin)) AS common_share"
    return transitions.selectExpr("origin AS current_city", "city", share_sql)


def predict_next_cities(history: EventHistory, zones: ZoneIndex) -> DataFrame:
    """Predict each user's most likely next city, using a model trained on the last month's actual destinations."""
    candidates = materialize(
        build_destination_candidates(history.month_earlier(), zones)
    )
    messages = trails.zoned_messages(history.last_month(), zones).selectExpr(
        "user_id", "city AS taken", *_EVENT_ORDER
    )
    arrivals = first_per_group(messages, ["user_id", "taken"], _EVENT_ORDER)
    departures = arrivals.join(
        candidates.filter("city = current_city"), "user_id"
    ).filter("taken != current_city")
    labels = first_per_group(
        departures.select(*arrivals.columns), ["user_id"], _EVENT_ORDER
    )
    training_data = candidates.filter("city != current_city").join(labels, "user_id")
    probability = fit_logistic_regression(
        training_data, _FEATURES, outcome="city = taken"
    )

    # The current city's row has a null `next_city` and is selected only if the directory has no other city name.
    is_other_city = expr("city != current_city")
    scored = build_destination_candidates(history, zones).select(
        "user_id",
        "current_city",
        when(is_other_city, col("city")).alias("next_city"),
        when(is_other_city, probability).otherwise(0.0).alias("probability"),
    )
    return last_per_group(
        scored, ["user_id", "current_city"], ["probability", "next_city"]
    ).select(*scored.columns)


def next_city_prediction(
    spark: SparkSession, folder: str, cut_day: date = CUTOFF_DAY
) -> DataFrame:
    """Predict the city that each user is most likely to visit next.

    Returns one row per user with a geolocated message before the cutoff date. No later data is used.
    """
    raw = RawLayer.in_folder(spark, folder)
    return predict_next_cities(
        EventHistory(raw.events(), cut_day), ZoneIndex(raw.cities())
    )
