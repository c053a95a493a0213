"""Extraction of new events from daily deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from wayfold.operators.narrowing import filter_by_keys
from wayfold.operators.ranking import first_per_group


def get_delivery_days(inbox: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        row.delivered_on for row in inbox.select("delivered_on").distinct().collect()
    )


def filter_new_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest delivered row with a non-null date for each event id not in `existing`.

    Existing ids far outnumber incoming ones, so they are filtered to the incoming ids before the anti join.
    """
    dated_events = incoming.filter("date IS NOT NULL")
    duplicate_ids = filter_by_keys(
        existing.select("event_id"), dated_events.select("event_id").distinct()
    )
    deduplicated = first_per_group(dated_events, ["event_id"], ["delivered_on"])
    return deduplicated.join(duplicate_ids, "event_id", "left_anti").select(
        *incoming.columns
    )
