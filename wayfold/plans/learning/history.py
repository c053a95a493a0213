"""A point-in-time view of the event log for model training and scoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from wayfold.sources.events import DateRange


class EventHistory:
    """Events before a cutoff date. Models take this instead of the full log to prevent data leakage."""

    def __init__(self, events: DataFrame, cut_day: date) -> None:
        self.cut_day = cut_day
        self.events = events.filter(DateRange.before(cut_day).condition())
        self.days_in_last_month = (cut_day.replace(day=1) - timedelta(days=1)).day
        self._month_ago = cut_day - timedelta(days=self.days_in_last_month)

    def month_earlier(self) -> EventHistory:
        """Return the history as of one month before the cutoff date."""
        return EventHistory(self.events, self._month_ago)

    def last_month(self) -> DataFrame:
        """Return events from the month before the cutoff date, which is the label window for `month_earlier`."""
        return self.events.filter(DateRange(first=self._month_ago).condition())
