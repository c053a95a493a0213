"""The daily mart refresh: input validation, job order, retries and restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support.results import assert_same_rows, run_sql_definition, to_sorted_tuples
from tests.support.tables import CITIES, MELBOURNE, PERTH, SYDNEY, message, subscription
from wayfold.plans.lake.events import events_flat
from wayfold.plans.marts.refresh import Mart, read_marts, refresh_marts, run_day
from wayfold.plans.marts.rezoning import restate_zones, store_zoned_tables
from wayfold.sources import sinks
from wayfold.sources.raw import RawLayer
from wayfold.sources.schemas import SchemaMismatch
from wayfold.sources.sinks import mart_folder, publish_mart, overwrite_table
from wayfold.streaming.users import stream_user_sessions


@pytest.fixture
def raw(raw_of):
    return raw_of(
        *(
            row
            for user in (1, 2)
            for row in (message(user, "2022-03-01", SYDNEY), subscription(user, 7))
        )
    )


def make_failing_marts(attempts, **failure_counts):
    """Return stub marts that record each write attempt and fail the given number of times."""

    def write(raw, path, days):
        name = Path(path).name.removeprefix("mart=")
        attempts.append(name)
        if attempts.count(name) <= failure_counts[name]:
            raise OSError("made to fail by the test")
        return raw.spark.range(1)

    return [
        Mart(name, write, lambda df, by: df.groupBy(*by).count())
        for name in failure_counts
    ]


def test_failed_job_is_retried_once(raw, output):
    attempts = []
    refresh_marts(
        raw, output, marts=make_failing_marts(attempts, first=0, second=1, third=0)
    )
    assert attempts == ["first", "second", "second", "third"]


def test_remaining_jobs_do_not_start_after_failed_retry(raw, output):
    attempts = []
    with pytest.raises(OSError):
        refresh_marts(
            raw, output, marts=make_failing_marts(attempts, first=0, second=2, third=0)
        )
    assert attempts == ["first", "second", "second"]


def test_restart_overwrites_output_of_interrupted_run(raw, output):
    raw.spark.range(5).toDF("user_id").write.parquet(mart_folder(output, "user_mart"))
    assert to_sorted_tuples(
        refresh_marts(raw, output), "run_order", "mart", "row_count", "places", "total"
    ) == [
        (1, "user_mart", 2, 1, 2),
        (2, "zone_mart", 1, 1, 2),
        (3, "friend_recommendations", 1, 1, 2),
    ]


def test_log_schema_mismatch_fails_before_any_job_runs(raw, output, tmp_path):
    invalid_event_col = (
        col("event").dropFields("message_to").withField("datetime", lit("yesterday"))
    )
    raw.log().withColumn("event", invalid_event_col).write.parquet(
        str(tmp_path / "changed")
    )
    with pytest.raises(
        SchemaMismatch, match="event.message_to is missing; event.datetime is string"
    ):
        refresh_marts(replace(raw, events_path=str(tmp_path / "changed")), output)
    assert not Path(output).exists()


def test_city_file_header_mismatch_fails_run(raw, output, tmp_path):
    (tmp_path / "cities.csv").write_text("id;city;lat;lon\n1;Sydney;-33,86;151,21\n")
    with pytest.raises(SchemaMismatch, match="lng is missing"):
        refresh_marts(replace(raw, cities_path=str(tmp_path / "cities.csv")), output)


@pytest.mark.parametrize("report", [events_flat, stream_user_sessions])
def test_log_without_event_ids_is_rejected_with_import_hint(raw, tmp_path, report):
    raw.log().drop("event_id").write.parquet(str(tmp_path / "geo_events.parquet"))
    raw.city_cells().write.parquet(str(tmp_path / "geo_cities.parquet"))
    with pytest.raises(SchemaMismatch, match="event_id is missing.*import-log"):
        report(raw.spark, str(tmp_path))


def test_daily_run_uses_full_contact_and_subscription_history(raw_of, output):
    run_day_events = [message(user, "2022-05-01", SYDNEY) for user in (1, 2, 3)]
    past_events = [
        message(1, "2022-01-05", PERTH, to=2),
        *(subscription(user, 7, "2022-01-05") for user in (1, 2, 3)),
    ]
    assert to_sorted_tuples(
        run_day(raw_of(*run_day_events, *past_events), output, date(2022, 5, 1))
    ) == [
        ("friend_recommendations", "1", 2, 3),
        ("user_mart", "Sydney", 3, 3),
        ("zone_mart", "1", 1, 3),
    ]


@pytest.mark.parametrize("place", [mart_folder, "{}/{}".format])
def test_repeated_write_failures_preserve_existing_mart(spark, output, place):
    path = place(output, "numbers")
    overwrite_table(spark.range(3), path)
    failing_df = spark.range(0, 99, 1, 2).selectExpr(
        "if(id < 98, id, raise_error('made to fail by the test')) AS id"
    )
    for _ in range(2):
        with pytest.raises(Exception, match="made to fail"):
            overwrite_table(failing_df, path)
    assert to_sorted_tuples(spark.read.parquet(path)) == [(0,), (1,), (2,)]


def test_publish_writes_once_and_replaces_previous_version_even_when_empty(
    spark, output, monkeypatch
):
    monkeypatch.delattr(sinks, "materialize")
    for num_rows in (3, 2, 0, 0, 1):
        publish_mart(spark.range(9).filter(f"id < {num_rows}"), output, "numbers")
        assert to_sorted_tuples(
            spark.read.parquet(mart_folder(output, "numbers"))
        ) == list(zip(range(num_rows)))


def test_city_directory_change_restates_all_tables(spark, folder_of, output):
    log = [
        message(user, day, MELBOURNE)
        for user in (1, 2)
        for day in ("2022-01-01", "2022-03-01")
    ]
    log += [subscription(1, 7), subscription(2, 7), message(3, "2022-03-01", PERTH)]
    store_zoned_tables(
        RawLayer.in_folder(spark, folder_of(*log, cities=[CITIES[0], CITIES[2]])),
        output,
    )
    updated_folder = folder_of(*log, cities=CITIES[:2])
    assert to_sorted_tuples(
        restate_zones(RawLayer.in_folder(spark, updated_folder), output)
    ) == [
        ("1", "kept", 0, 4, 4, 0, 2, 0, 1, 0),
        ("2", "added", 5, 0, 0, 5, 0, 2, 0, 1),
        ("3", "removed", 0, 1, 1, 0, 0, 0, 0, 0),
    ]
    for mart, stored_df in read_marts(spark, output):
        assert_same_rows(stored_df, run_sql_definition(mart.name, updated_folder))
