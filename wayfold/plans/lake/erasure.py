"""Erasure of closed accounts from the date-partitioned event log and its downstream marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, expr

from wayfold.limits import Limit
from wayfold.operators.changes import count_changes
from wayfold.operators.narrowing import (
    prefilter_by_keys,
    split_by_any_column,
    filter_by_keys,
)
from wayfold.operators.skew import KeySalter
from wayfold.operators.totals import sum_by_key
from wayfold.plans.marts.refresh import read_marts, write_marts
from wayfold.sources import files
from wayfold.sources.events import flatten
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import overwrite_days, overwrite_table
from wayfold.sources.workspace import materialize, scratch_space, new_work_folder

OWNER_FIELDS = (
    "message_from",
    "reaction_from",
    "subscription_user",
    "registration_user",
)
_USER_ID_FIELDS = ("message_to", *OWNER_FIELDS)


def erase_users(raw: RawLayer, output: str, users: DataFrame) -> DataFrame:
    """Erase each `user_id` from the deduplicated, date-partitioned log and from the marts under `output`.

    An event is deleted if any of its owners is erased; in the remaining messages, an erased recipient is set to
    null. Only affected partitions are rewritten, and no intermediate copy is left behind. Rerun it if interrupted.

    Returns the before, after, deleted, inserted and updated row counts per log partition and per mart.
    """
    if files.glob_paths(
        raw.spark, raw.path_of("events"), "*.parquet"
    ) or not files.is_folder(raw.spark, raw.events_path):
        raise ValueError(
            f"{raw.events_path} must be partitioned by date; see `wayfold load-lake`"
        )
    report_folder = new_work_folder(raw.spark, "erasure")
    with scratch_space(raw.spark):
        marts_before = [materialize(df) for _, df in read_marts(raw.spark, output)]
        user_ids = materialize(
            users.select(col("user_id").cast("bigint")).dropna().distinct()
        )
        reports = [_erase_from_log(raw, user_ids)]
        write_marts(raw, output)
        for before, (mart, after) in zip(marts_before, read_marts(raw.spark, output)):
            reports.append(
                count_changes(before, after, mart.keys).selectExpr(
                    f"'{mart.name}'", "'all'", "*"
                )
            )
        return overwrite_table(reduce(DataFrame.union, reports), report_folder)


def erase_listed_users(raw: RawLayer, output: str, user_list: str) -> DataFrame:
    """Erase the users listed in a Parquet table from the date-partitioned log and from the marts under `output`."""
    return erase_users(raw, output, raw.spark.read.parquet(user_list))


def _erase_from_log(raw: RawLayer, users: DataFrame) -> DataFrame:
    """Rewrite the log and return change counts per day.

    A single scan materializes the candidate events, which may reference an erased user, and the search for affected
    events reads only those. Candidates are diffed after the rewrite; all other events are only counted.
    """
    log = raw.log()
    candidates, non_candidates = split_by_any_column(
        log, [f"event.{field}" for field in _USER_ID_FIELDS], users
    )
    candidates = materialize(candidates)
    roles_sql = f"posexplode(array({', '.join(_USER_ID_FIELDS)})) AS (role, user_id)"
    user_refs = (
        flatten(candidates)
        .selectExpr("event_id", "date", roles_sql)
        .filter("user_id IS NOT NULL")
    )
    affected = materialize(
        filter_by_keys(user_refs, users)
        .groupBy("event_id", "date")
        .agg(expr("max(role) > 0 AS owned"))
    )

    counts_before = materialize(_count_rows_by_day(log, "rows_before"))
    daily_counts = sum_by_key(
        [
            counts_before,
            _count_rows_by_day(candidates, "suspects"),
            _count_rows_by_day(affected, "affected"),
        ],
        ["date"],
    )
    affected_days = daily_counts.filter("affected > 0").collect()
    partition_filter = col("date").isin([day.date for day in affected_days])
    if affected_days:
        _rewrite_days(
            raw,
            affected_days,
            affected,
            *(df.filter(partition_filter) for df in (log, candidates, non_candidates)),
        )

    rewritten_log = raw.log()
    after = prefilter_by_keys(
        rewritten_log.filter(partition_filter), candidates.select("event_id")
    )
    before = _fingerprints(candidates.filter(partition_filter))
    after = _fingerprints(after)
    changes = count_changes(before, after, ["date", "event_id"], by=["date"]).select(
        "date", "deleted", "updated"
    )
    daily_report = sum_by_key(
        [counts_before, _count_rows_by_day(rewritten_log, "rows_after"), changes],
        ["date"],
    )
    count_exprs = (
        "rows_before",
        "rows_after",
        "deleted",
        "rows_after - rows_before + deleted AS inserted",
        "updated",
    )
    return daily_report.selectExpr(
        "'events' AS store", "string(date) AS part", *count_exprs
    )


def _count_rows_by_day(events: DataFrame, count_column: str) -> DataFrame:
    return events.groupBy("date").agg(count("*").alias(count_column))


def _fingerprints(log: DataFrame) -> DataFrame:
    return log.selectExpr("date", "event_id", "xxhash64(lat, lon, event) AS content")


def _rewrite_days(
    raw: RawLayer,
    days: list[Row],
    affected: DataFrame,
    log: DataFrame,
    candidates: DataFrame,
    non_candidates: DataFrame,
) -> None:
    """Overwrite the affected partitions. The log is already partitioned by date, so it is written without a shuffle.

    If there are too many affected events to broadcast, only the candidates are shuffled and written to separate files.
    """
    erasure_flags = affected.drop("date")
    if sum(day.affected for day in days) <= Limit.BROADCAST_KEYS.of(log):
        retained_events = _apply_erasure(log, broadcast(erasure_flags))
    else:
        redacted = materialize(_apply_erasure(candidates, erasure_flags))
        retained_events = non_candidates.unionByName(
            KeySalter(redacted, ["date"], Limit.FILE_ROWS).deal_by_day(redacted)
        )
    # Partitions that retain a row are overwritten anyway. Listing them would cost an extra scan for empty partitions.
    overwrite_days(
        retained_events,
        raw.events_path,
        "date",
        {day.date for day in days if day.suspects == day.rows_before},
    )


def _apply_erasure(log: DataFrame, erasure_flags: DataFrame) -> DataFrame:
    """Drop the events flagged as `owned`, and set `message_to` to null on the other flagged events."""
    retained_events = log.join(erasure_flags, "event_id", "left").filter(
        "owned IS NOT TRUE"
    )
    redacted_event = col("event").withField(
        "message_to", expr("if(owned IS NULL, event.message_to, NULL)")
    )
    return retained_events.withColumn("event", redacted_event).drop("owned")
