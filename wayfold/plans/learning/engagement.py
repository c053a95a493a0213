"""Predict new contacts between users and user churn.

Both models are trained the same way: features are computed as of one month before the cutoff date, and labels come
from the month that follows. The fitted model then scores features computed as of the cutoff date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wayfold.operators import social
from wayfold.operators.models import fit_logistic_regression
from wayfold.operators.overlap import with_shared_count
from wayfold.operators.social import PAIR_COLUMNS
from wayfold.plans.defaults import CUTOFF_DAY
from wayfold.plans.learning.history import EventHistory
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

_CHURN_FEATURES = (
    "ln(active_days)",
    "log1p(last_week_days)",
    "log1p(last_fortnight_days)",
    "ln(all_days)",
    "ln(idle_days)",
    "idle_days / 10",
    "ln(known_days)",
    "sqrt(idle_days * all_days / known_days)",
)
_CONTACT_FEATURES = (
    "ln(shared_channels)",
    "log1p(common_contacts)",
    "distance_km",
    "log1p(least(a.active_days, b.active_days))",
    "log1p(greatest(a.active_days, b.active_days))",
    "ln(a.all_days) + ln(b.all_days)",
    "ln(least(a.idle_days, b.idle_days))",
    "ln(greatest(a.idle_days, b.idle_days))",
)


def build_activity_features(history: EventHistory) -> DataFrame:
    """Count each user's active days in the last month, fortnight, week and full history, and the days since their
    latest and first activity.
    """
    return (
        history.events.filter("actor IS NOT NULL")
        .selectExpr(
            "actor AS user_id", f"datediff(DATE '{history.cut_day}', date) AS age"
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            expr(f"count_if(age <= {history.days_in_last_month}) AS active_days"),
            expr("count_if(age <= 14) AS last_fortnight_days"),
            expr("count_if(age <= 7) AS last_week_days"),
            expr("count(*) AS all_days"),
            expr("min(age) AS idle_days"),
            expr("max(age) AS known_days"),
        )
    )


def predict_churn_probabilities(history: EventHistory) -> DataFrame:
    """For each user active in the last month, predict the probability of no activity in the next month."""
    retained = (
        history.last_month()
        .selectExpr("actor AS user_id", "true AS returned")
        .distinct()
    )
    training_data = (
        build_activity_features(history.month_earlier())
        .filter("active_days > 0")
        .join(retained, "user_id", "left")
    )
    probability = fit_logistic_regression(
        training_data, _CHURN_FEATURES, outcome="returned IS NULL"
    )
    active_users = build_activity_features(history).filter("active_days > 0")
    return active_users.select(
        "user_id", "active_days", probability.alias("probability")
    )


def user_lapse_prediction(
    spark: SparkSession, folder: str, cut_day: date = CUTOFF_DAY
) -> DataFrame:
    """Score active users by their risk of churning next month.

    Returns one row per user active in the month before the cutoff date. No later data is used.
    """
    return predict_churn_probabilities(
        EventHistory(RawLayer.in_folder(spark, folder).events(), cut_day)
    )


def build_candidate_features(history: EventHistory) -> DataFrame:
    """Return recommended pairs with their mutual contact count and each user's activity features in `a` and `b`."""
    pairs = social.friend_candidates(history.events)
    activity = materialize(build_activity_features(history)).selectExpr(
        "user_id", "struct(active_days, all_days, idle_days)"
    )
    return (
        with_shared_count(
            pairs,
            social.symmetrize_pairs(social.contacts(history.events)),
            "common_contacts",
        )
        .join(activity.toDF("user_left", "a"), "user_left")
        .join(activity.toDF("user_right", "b"), "user_right")
    )


def predict_contact_probabilities(history: EventHistory) -> DataFrame:
    """For each recommended pair, predict the probability that either user messages the other in the next month."""
    labels = social.contacts(history.last_month()).withColumn("wrote", lit(True))
    training_data = build_candidate_features(history.month_earlier()).join(
        labels, PAIR_COLUMNS, "left"
    )
    probability = fit_logistic_regression(
        training_data, _CONTACT_FEATURES, outcome="wrote IS NOT NULL"
    )
    return build_candidate_features(history).select(
        *PAIR_COLUMNS, probability.alias("probability")
    )


def contact_prediction(
    spark: SparkSession, folder: str, cut_day: date = CUTOFF_DAY
) -> DataFrame:
    """Score recommendations by the probability of a message between the two users within a month.

    Returns one row per pair recommended as of the day before the cutoff date. No later data is used.
    """
    return predict_contact_probabilities(
        EventHistory(RawLayer.in_folder(spark, folder).events(), cut_day)
    )
