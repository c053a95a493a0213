"""Build trails from geolocated messages, sessionize them into stays, and aggregate stays into user profiles.

A trail is a user's messages in time order, deduplicated per timestamp by keeping the one closest to its city.
`keys` identifies a trail: usually just the user, optionally combined with a snapshot date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from wayfold.functions.times import local_time
from wayfold.operators.ranking import first_per_group, last_per_group
from wayfold.operators.timeline import Timeline, apply_over_timelines
from wayfold.operators.zones import ZoneIndex

# Minimum number of days between a stay's start and end dates for it to qualify as a home.
HOME_MIN_DAYS = 27

USER_KEY = ("user_id",)

# Expressions that turn a single message into a stay fragment, and the aggregates that merge fragments.
_FRAGMENT_EXPRS = (
    "date AS start_date",
    "date AS end_date",
    "datetime AS last_seen",
    "1 AS messages",
)
_STAY_AGGREGATES = {
    "start_date": "min",
    "end_date": "max",
    "last_seen": "max",
    "messages": "sum",
}


def zoned_messages(events: DataFrame, zones: ZoneIndex, *extra_cols: str) -> DataFrame:
    """Return geolocated messages as `user_id, datetime, distance_km, event_id, date, city` plus `extra_cols`."""
    messages = events.filter("message_from IS NOT NULL").selectExpr(
        "message_from AS user_id", "datetime", "event_id", "date", "lat", "lon"
    )
    return zones.assign(messages).select(
        "user_id", "datetime", "distance_km", "event_id", "date", "city", *extra_cols
    )


def _apply_over_trails(
    messages: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    def deduplicate_and_transform(df: DataFrame, timeline: Timeline) -> DataFrame:
        return transform(
            first_per_group(df, [*keys, "datetime"], ["distance_km", "event_id"]),
            timeline,
        )

    return apply_over_timelines(messages, keys, ["datetime"], deduplicate_and_transform)


def with_previous_message(messages: DataFrame, *lag_cols: str) -> DataFrame:
    """Return trail messages with `previous`, a struct of the preceding message's `lag_cols` (null for the first)."""
    struct_expr = f"struct({', '.join(lag_cols)})"
    return _apply_over_trails(
        messages,
        USER_KEY,
        lambda trail, timeline: timeline.with_previous(trail, struct_expr),
    )


def latest_message_per_user(messages: DataFrame) -> DataFrame:
    """Return the last message of each user's trail without building the full trail."""
    tiebreakers = {"closeness": expr("-distance_km"), "seniority": expr("~event_id")}
    latest = last_per_group(
        messages.withColumns(tiebreakers), USER_KEY, ["datetime", *tiebreakers]
    )
    return latest.select(*messages.columns)


def stays(
    messages: DataFrame, keys: Sequence[str] = USER_KEY, summed: Sequence[str] = ()
) -> DataFrame:
    """Group consecutive trail messages with the same city name into stays, numbered from 0.

    Returns the keys, `stay_no, city, start_date, end_date, days, messages, last_seen`, the sums of the `summed`
    columns, and the city's `timezone` if present in the input. Days without messages don't end a stay.
    """
    return _merge_consecutive_runs(messages, keys, summed, _FRAGMENT_EXPRS)


def build_stay_fragments(messages: DataFrame, split_col: str) -> DataFrame:
    """Group consecutive messages with the same city, time zone and `split_col`, as input to `merge_stay_fragments`.

    Filtering the fragments on `split_col` gives the same stays as filtering the messages on it. To guarantee this,
    messages that share a timestamp but differ in `split_col` are all kept, each as its own fragment.
    """

    def aggregate_runs(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = first_per_group(
            df, [*USER_KEY, "datetime", split_col], ["distance_km", "event_id"]
        )
        tied_messages = collect_list(struct(*deduplicated.columns[2:])).alias("rivals")
        by_timestamp = (
            deduplicated.groupBy(*USER_KEY, "datetime")
            .agg(tied_messages)
            .selectExpr("*", "inline(rivals)")
        )
        tiebreaker = (
            "if(size(rivals) > 1, struct(distance_km, event_id), NULL) AS claim"
        )
        labeled = by_timestamp.selectExpr(
            "*",
            f"struct(city, timezone, {split_col}, {tiebreaker}) AS piece",
            *_FRAGMENT_EXPRS,
        )
        return timeline.runs(labeled.drop("rivals"), ["piece"], _STAY_AGGREGATES)

    fragments = apply_over_timelines(
        messages, USER_KEY, ["datetime", "event_id"], aggregate_runs
    )
    return fragments.selectExpr(
        *USER_KEY,
        "piece.*",
        "piece.claim.*",
        "last_seen AS datetime",
        *_STAY_AGGREGATES,
    ).drop("claim")


def merge_stay_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge fragments from `build_stay_fragments` into `stays`."""
    return _merge_consecutive_runs(fragments, keys, (), ())


def merge_period_stays(period_stays: DataFrame, period_col: str) -> DataFrame:
    """Merge per-period stays into `stays` over the full trail. Each user's rows are processed in a single task."""
    city_cols = ["city", "timezone"]
    return _runs_to_stays(
        Timeline(USER_KEY, [period_col, "stay_no"]).runs(
            period_stays, city_cols, _STAY_AGGREGATES
        ),
        USER_KEY,
        city_cols,
        (),
    )


def _merge_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    summed: Sequence[str],
    derived_exprs: Sequence[str],
) -> DataFrame:
    city_cols = [name for name in ("city", "timezone") if name in df.columns]
    aggregates = {**_STAY_AGGREGATES, **dict.fromkeys(summed, "sum")}

    def aggregate_runs(trail: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.runs(
            trail.selectExpr("*", *derived_exprs), city_cols, aggregates
        )

    return _runs_to_stays(
        _apply_over_trails(df, keys, aggregate_runs), keys, city_cols, summed
    )


def _runs_to_stays(
    runs: DataFrame,
    keys: Sequence[str],
    city_cols: Sequence[str],
    summed: Sequence[str],
) -> DataFrame:
    duration = "datediff(end_date, start_date) AS days"
    return runs.selectExpr(
        *keys,
        "run_no AS stay_no",
        *city_cols,
        "start_date",
        "end_date",
        duration,
        "messages",
        "last_seen",
        *summed,
    )


def latest_home_city(min_days: int = HOME_MIN_DAYS) -> Column:
    """Return an aggregate expression for the city of a user's latest stay of at least `min_days`, or null if none."""
    return expr(
        f"(max(struct(end_date, stay_no, city)) FILTER (WHERE days >= {min_days})).city AS home_city"
    )


def find_home_cities(stays_df: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Return `user_id, home_city` for users with a stay of at least `min_days`."""
    return (
        stays_df.filter(f"days >= {min_days}")
        .groupBy(*USER_KEY)
        .agg(latest_home_city(min_days))
    )


def build_user_profiles(
    stays_df: DataFrame, keys: Sequence[str] = USER_KEY, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Build one user mart row per key. `stays_df` must include `timezone`."""
    return (
        stays_df.groupBy(*keys)
        .agg(
            expr("max(struct(stay_no, city, timezone, last_seen)) AS current"),
            latest_home_city(min_days),
            expr("count(*) AS travel_count"),
            expr(
                "sort_array(collect_list(struct(stay_no, city))).city AS travel_array"
            ),
        )
        .select(
            *keys,
            expr("current.city AS act_city"),
            local_time("current.last_seen", "current.timezone").alias("local_time"),
            "home_city",
            "travel_count",
            "travel_array",
        )
    )
