"""The daily run that rebuilds all three marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.operators.activity import ZONE_WEEK_KEYS
from wayfold.operators.social import PAIR_COLUMNS
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.defaults import RUN_DAY
from wayfold.plans.marts.friends import write_recommendations
from wayfold.plans.marts.users import write_user_mart
from wayfold.plans.marts.zones import write_zone_mart
from wayfold.sources.events import ALL_DAYS, DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import mart_folder
from wayfold.sources.workspace import new_work_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A mart's name, writer, control totals (`row_count, places, total`, by `place` or overall) and key columns."""

    name: str
    write: Callable[[RawLayer, str, DateRange], DataFrame]
    totals: Callable[[DataFrame, Sequence[str]], DataFrame]
    keys: Sequence[str] = ()


def _totals(
    df: DataFrame, by: Sequence[str], count_sql: str, total_sql: str
) -> DataFrame:
    measures = (
        f"{count_sql} AS row_count",
        "count(DISTINCT place) AS places",
        f"coalesce({total_sql}, 0) AS total",
    )
    return df.groupBy(*by).agg(*map(expr, measures))


def _user_totals(stored: DataFrame, by: Sequence[str]) -> DataFrame:
    return _totals(
        stored.withColumnRenamed("act_city", "place"),
        by,
        "count(*)",
        "sum(travel_count)",
    )


def _zone_totals(stored: DataFrame, by: Sequence[str]) -> DataFrame:
    return _totals(
        stored.withColumnRenamed("zone_id", "place"),
        by,
        "count(*)",
        "sum(week_message)",
    )


def _recommendation_totals(stored: DataFrame, by: Sequence[str]) -> DataFrame:
    pair_users = stored.selectExpr(
        "zone_id AS place",
        "posexplode(array(user_left, user_right)) AS (side, user_id)",
    )
    return _totals(pair_users, by, "count_if(side = 0)", "count(DISTINCT user_id)")


def _write_full_history_recommendations(
    raw: RawLayer, path: str, days: DateRange, zones: ZoneIndex | None = None
) -> DataFrame:
    """Write recommendations from the full history, ignoring `days` because subscriptions and contacts never expire."""
    return write_recommendations(raw, path, zones=zones)


MARTS = (
    Mart("user_mart", write_user_mart, _user_totals, ["user_id"]),
    Mart("zone_mart", write_zone_mart, _zone_totals, ZONE_WEEK_KEYS),
    Mart(
        "friend_recommendations",
        _write_full_history_recommendations,
        _recommendation_totals,
        PAIR_COLUMNS,
    ),
)


def marts_with_zones(zones: ZoneIndex) -> list[Mart]:
    """Return the three marts with their writers bound to a prebuilt zone index."""
    return [replace(mart, write=partial(mart.write, zones=zones)) for mart in MARTS]


def write_marts(
    raw: RawLayer,
    output: str,
    days: DateRange = ALL_DAYS,
    marts: Sequence[Mart] = MARTS,
) -> list[tuple[Mart, DataFrame]]:
    """Validate the inputs, overwrite the marts under `output` sequentially, and return each with its stored data.

    The user and zone marts use the given days; recommendations use the full history. A failed job is retried once.
    A second failure aborts the run before any later job starts, and leaves the previously stored mart unchanged.
    """
    raw.check_cities()
    raw = raw.with_frozen_cities()
    raw.check_log()
    return [
        (mart, _write_with_retry(mart, raw, mart_folder(output, mart.name), days))
        for mart in marts
    ]


def read_marts(spark: SparkSession, output: str) -> list[tuple[Mart, DataFrame]]:
    """Read the marts stored under `output`, dropping the processing timestamp."""
    return [
        (
            mart,
            spark.read.parquet(mart_folder(output, mart.name)).drop("processed_dttm"),
        )
        for mart in MARTS
    ]


def refresh_marts(
    raw: RawLayer,
    output: str,
    days: DateRange = ALL_DAYS,
    marts: Sequence[Mart] = MARTS,
) -> DataFrame:
    """Rebuild the three marts under `output`, and return control totals for the stored data.

    The user and zone marts use the given days; recommendations use the full history.
    """
    summaries = [
        mart.totals(stored, []).selectExpr(
            f"'{mart.name}' AS mart", f"{run_order} AS run_order", "*"
        )
        for run_order, (mart, stored) in enumerate(
            write_marts(raw, output, days, marts), start=1
        )
    ]
    return reduce(DataFrame.unionByName, summaries)


def run_day(raw: RawLayer, output: str, day: date = RUN_DAY) -> DataFrame:
    """Rebuild the user and zone marts from one day and recommendations from all days, and return totals by place."""
    summaries = [
        mart.totals(stored, ["place"]).selectExpr(
            f"'{mart.name}' AS mart", "place", "row_count", "total"
        )
        for mart, stored in write_marts(raw, output, DateRange.only(day))
    ]
    return reduce(DataFrame.unionByName, summaries)


def _write_with_retry(
    mart: Mart, raw: RawLayer, path: str, days: DateRange
) -> DataFrame:
    log.info("writing %s to %s", mart.name, path)
    try:
        return mart.write(raw, path, days)
    except Exception:
        log.warning("%s failed and is tried once more", mart.name, exc_info=True)
    return mart.write(raw, path, days)


def daily_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three marts sequentially, as in the nightly run.

    Returns one row of control totals per mart, computed from the stored data.
    """
    return refresh_marts(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "marts")
    )


def scheduled_daily_run(
    spark: SparkSession, folder: str, day: date = RUN_DAY
) -> DataFrame:
    """Build the user and zone marts for one day and refresh the recommendations, as in the scheduled nightly run.

    Returns each stored mart's row count and control total per city or zone.
    """
    return run_day(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "marts"), day
    )
