"""Forecast daily active users per zone.

A single zone is too noisy to estimate its trend or weekly seasonality, so both are fitted on the total across all
zones. The forecast total is then allocated to zones by their recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode

from wayfold.operators.activity import daily_active_users
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.defaults import FORECAST_START
from wayfold.plans.learning.history import EventHistory
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize

_TREND_HALF_LIFE_DAYS = 8 * 7
# Shrinkage halves the slope of a series this long. It barely affects longer series and flattens one of a few days.
_SLOPE_PRIOR_DAYS = 4 * 7
_SHARE_HALF_LIFE_DAYS = 14


def forecast_active_users(
    history: EventHistory, zones: ZoneIndex, horizon: int = 14
) -> DataFrame:
    """Return a daily `forecast` per zone from the cutoff date, with the same weekday's latest value as `naive`."""
    daily_users = materialize(
        daily_active_users(history.events, zones).selectExpr(
            "zone_id", f"datediff(date, DATE '{history.cut_day}') AS day", "users"
        )
    )
    daily_totals = dict(daily_users.groupBy("day").sum("users").collect())
    zone_levels = daily_users.groupBy("zone_id").agg(
        expr(
            f"sum(CAST(users * pow(2, day / {_SHARE_HALF_LIFE_DAYS}) AS DECIMAL(24, 9))) AS level"
        ),
        array(*(expr(f"sum(if(day = {day}, users, 0))") for day in range(-7, 0))).alias(
            "last_week"
        ),
    )
    return (
        zone_levels.withColumn("all_levels", zone_levels.agg(F.sum("level")).scalar())
        .select(
            "*",
            posexplode(lit(forecast_series(daily_totals, horizon))).alias(
                "day", "total"
            ),
        )
        .selectExpr(
            "zone_id",
            f"date_add(DATE '{history.cut_day}', day) AS date",
            "coalesce(try_divide(total * level, all_levels), 0) AS forecast",
            "last_week[day % 7] AS naive",
        )
    )


def forecast_series(values: dict[int, int], horizon: int) -> list[float]:
    """Forecast a daily series, keyed by negative day offsets, with a linear trend times a weekday factor.

    The fit uses the full history, with exponential weights that favour recent days.
    """
    if not values:
        return [0.0] * horizon
    past = np.arange(min(values), 0)
    future = np.arange(horizon)
    series = np.array([values.get(day, 0) for day in past], dtype=float)
    weights = 2 ** (past / _TREND_HALF_LIFE_DAYS)
    mean_day = np.average(past, weights=weights)
    level = np.average(series, weights=weights)
    slope = (
        weights
        @ ((past - mean_day) * series)
        / (weights @ (past - mean_day) ** 2 + _SLOPE_PRIOR_DAYS**3 / 12)
    )
    trend = np.polynomial.Polynomial([level - slope * mean_day, slope])
    observed, expected = (
        np.bincount(past % 7, weights * y, minlength=7)
        for y in (series, trend(past).clip(min=0))
    )
    weekday_factors = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
    return (trend(future).clip(min=0) * weekday_factors[future % 7]).tolist()


def zone_activity_forecast(
    spark: SparkSession, folder: str, cut_day: date = FORECAST_START
) -> DataFrame:
    """Forecast each zone's daily active users for the two weeks starting on the cutoff date.

    Returns one row per zone and day. `naive` is a seasonal naive baseline that repeats the last observed week.
    """
    raw = RawLayer.in_folder(spark, folder)
    return forecast_active_users(
        EventHistory(raw.events(), cut_day), ZoneIndex(raw.cities())
    )
