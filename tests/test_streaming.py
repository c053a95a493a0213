"""Tests for streaming jobs with out-of-order events across micro-batches and restarts after failure."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import awkward
from tests.support.results import assert_same_rows, run_sql_definition, to_sorted_tuples
from tests.support.tables import (
    PERTH,
    SYDNEY,
    append_events,
    message,
    north_of,
    subscription,
    write_tables,
)
from wayfold.sources.raw import RawLayer
from wayfold.streaming.alerts import NearbyAlerts
from wayfold.streaming.enrichment import EventEnrichmentJob
from wayfold.streaming.friends import FriendRecommendationsJob
from wayfold.streaming.users import CurrentCityJob, SessionsJob, StaysJob
from wayfold.streaming.zones import NewUsersJob, ZoneActivityJob

DEFINITIONS = {
    EventEnrichmentJob: "stream_event_enrichment",
    FriendRecommendationsJob: "stream_friend_recommendations",
    NearbyAlerts: "stream_nearby_alerts",
    CurrentCityJob: "stream_current_city",
    StaysJob: "stream_stays",
    SessionsJob: "stream_user_sessions",
    NewUsersJob: "stream_new_users",
    ZoneActivityJob: "stream_zone_activity",
}


def stop_and_resume(job, raw, output):
    """Fail after the second micro-batch is written but before Spark commits it, then restart to replay it."""

    class FailingJob(job):
        def apply(self, batch_id, batch_df):
            super().apply(batch_id, batch_df)
            if batch_id == 1:
                raise OSError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        FailingJob(raw, output).catch_up(files_per_batch=1)
    return job(raw, output).catch_up(files_per_batch=1).toArrow()


@pytest.fixture(scope="module")
def three_files(tmp_path_factory, awkward_data):
    folder = write_tables(
        tmp_path_factory.mktemp("raw"), awkward_data.events[0::3], awkward.CITIES
    )
    append_events(folder, awkward_data.events[1::3])
    append_events(folder, awkward_data.events[2::3])
    return folder


@pytest.fixture(scope="module")
def resumed(spark, three_files, tmp_path_factory):
    """Stop and resume all streams, running them concurrently in one session as a deployment would."""
    raw = RawLayer.in_folder(spark, three_files)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                stop_and_resume, job, raw, str(tmp_path_factory.mktemp("out"))
            )
            for job in DEFINITIONS
        }


@pytest.fixture
def states(spark, folder_of, output):
    """Return a helper that streams batches of events and collects the selected result columns after each."""

    def run_batches(job, columns, *batches):
        folder = folder_of()
        for events in batches:
            append_events(folder, events)
            yield to_sorted_tuples(
                job(RawLayer.in_folder(spark, folder), output).catch_up(), *columns
            )

    return lambda *args: list(run_batches(*args))


def test_late_event_exactly_one_gap_from_two_sessions_merges_them(states):
    initial = [message(1, "2022-03-01 10:00"), message(1, "2022-03-01 11:00", SYDNEY)]
    late = [message(1, "2022-03-01 10:30", PERTH), *initial]
    assert states(SessionsJob, ["events", "zone_id"], initial, late) == [
        [(1, None), (1, "1")],
        [(3, "3")],
    ]


def test_late_message_superseding_another_merges_two_stays(states):
    trip = [
        message(1, f"2022-03-0{day}", pos)
        for day, pos in enumerate([SYDNEY, north_of(PERTH, 1), SYDNEY], start=1)
    ]
    assert states(
        StaysJob, ["stay_no", "city"], trip, [message(1, "2022-03-02", SYDNEY)]
    ) == [
        [(0, "Sydney"), (1, "Perth"), (2, "Sydney")],
        [(0, "Sydney")],
    ]


def test_removes_row_when_count_is_corrected_to_zero(states):
    batches = [message(1, "2022-03-02", SYDNEY)], [message(1, "2022-03-01", PERTH)]
    assert states(NewUsersJob, ["zone_id", "new_users"], *batches) == [
        [("1", 1)],
        [("3", 1)],
    ]


def test_dense_area_alerts_are_emitted_once_across_micro_batches(
    cramped, three_files, output
):
    alerts = NearbyAlerts(RawLayer.in_folder(cramped, three_files), output).catch_up(
        files_per_batch=2
    )
    assert_same_rows(alerts, run_sql_definition("stream_nearby_alerts", three_files))


def test_direct_message_retracts_recommendation(states):
    nearby_events = [
        row
        for user in (1, 2)
        for row in (subscription(user, 7), message(user, "2022-03-01", SYDNEY))
    ]
    messages = [message(2, "2022-01-01", to=1)]
    assert states(
        FriendRecommendationsJob, ["user_left", "user_right"], nearby_events, messages
    ) == [[(1, 2)], []]


def test_enrichment_partitions_by_date_and_ignores_late_duplicates(states, output):
    events = [message(1, "2022-03-01", SYDNEY), message(1, "2022-03-02")]
    assert (
        states(EventEnrichmentJob, ["city"], events, events)
        == [[(None,), ("Sydney",)]] * 2
    )
    assert sorted(path.name for path in Path(output, "events").glob("date=*")) == [
        "date=2022-03-01",
        "date=2022-03-02",
    ]
