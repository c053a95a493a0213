"""Event and new-user counts by zone and period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfold.functions.geo import is_located
from wayfold.functions.kinds import kind_flags
from wayfold.functions.times import month_start, week_start
from wayfold.operators.ranking import first_per_group
from wayfold.operators.totals import sum_by_key
from wayfold.operators.zones import ZoneIndex

ZONE_WEEK_KEYS = ("month", "week", "zone_id")
ZONE_MONTH_WINDOW = "PARTITION BY month, zone_id"
# Maps each event kind flag to its weekly count column.
EVENT_COUNT_COLUMNS = {
    "is_msg": "week_message",
    "is_react": "week_reaction",
    "is_sub": "week_subscription",
}
WEEK_COUNT_COLUMNS = (*EVENT_COUNT_COLUMNS.values(), "week_user")


def located_activity(events: DataFrame) -> DataFrame:
    """Select `event_id, actor, date, datetime, lat, lon` and kind flags for geolocated events. `actor` may be null."""
    located = events.filter(is_located()).withColumns(kind_flags())
    return located.select(
        "event_id", "actor", "date", "datetime", "lat", "lon", *EVENT_COUNT_COLUMNS
    )


def deduplicate_by_place_and_day(activity: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the event with the lowest id for each actor, date and location.

    Throughout this module, `extra_keys` are additional grouping columns; each group is processed independently.
    """
    # Select the whole row so that downstream steps needing different columns still share one scan and shuffle.
    return first_per_group(
        activity, ["actor", "date", "lat", "lon", *extra_keys], ["event_id"]
    )


def first_events(activity: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each actor's first event, a proxy for registration. Events with a null actor form one group."""
    return first_per_group(
        activity, ["actor", *extra_keys], ["date", "datetime", "event_id"]
    )


def weekly_event_counts(activity: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count messages, reactions and subscriptions per month, week and zone. Expects deduplicated events."""
    return sum_by_key(
        [
            _assign_zone_weeks(
                activity.withColumnsRenamed(EVENT_COUNT_COLUMNS),
                zones,
                *EVENT_COUNT_COLUMNS.values(),
            )
        ],
        ZONE_WEEK_KEYS,
    )


def weekly_count_contributions(
    activity: DataFrame, zones: ZoneIndex, *extra_keys: str
) -> DataFrame:
    """Return one row per event and one per actor, which sum to `WEEK_COUNT_COLUMNS` per month, week and zone."""
    new_users = first_events(
        activity.drop(*EVENT_COUNT_COLUMNS), *extra_keys
    ).selectExpr(
        *extra_keys, "date", "lat", "lon", "CAST(actor IS NOT NULL AS INT) AS week_user"
    )
    contributions = activity.withColumnsRenamed(EVENT_COUNT_COLUMNS).unionByName(
        new_users, allowMissingColumns=True
    )
    return _assign_zone_weeks(contributions, zones, *WEEK_COUNT_COLUMNS, *extra_keys)


def with_month_totals(weekly: DataFrame) -> DataFrame:
    """Add the zone's monthly totals to each weekly row."""
    total_exprs = (
        f"sum({name}) OVER ({ZONE_MONTH_WINDOW}) AS {name.replace('week_', 'month_')}"
        for name in WEEK_COUNT_COLUMNS
    )
    return weekly.selectExpr("*", *total_exprs)


def zone_days(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return `zone_id, date, actor` for each geolocated event with a non-null actor."""
    actor_events = events.filter("actor IS NOT NULL").select(
        "actor", "date", "lat", "lon"
    )
    return zones.assign(actor_events).select("zone_id", "date", "actor")


def daily_active_users(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count distinct active users as `zone_id, date, users`. Days without any in a zone are omitted."""
    return (
        zone_days(events, zones)
        .distinct()
        .groupBy("zone_id", "date")
        .count()
        .withColumnRenamed("count", "users")
    )


def _assign_zone_weeks(
    located: DataFrame, zones: ZoneIndex, *columns: str
) -> DataFrame:
    """Key each row by month, week and zone. A week that spans a month boundary is split between the two months."""
    with_periods = zones.assign(located).withColumns(
        {"month": month_start(), "week": week_start()}
    )
    return with_periods.selectExpr(*ZONE_WEEK_KEYS, *columns)
