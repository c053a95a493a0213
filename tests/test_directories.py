"""Tests for reading the manually maintained reference tables."""

from dataclasses import replace

import pytest

from tests.support import awkward
from tests.support.results import assert_same_rows, to_sorted_tuples
from wayfold.functions.times import local_time
from wayfold.plans.lake.cities import write_city_directory
from wayfold.sources.directories import parse_degrees, read_timezones
from wayfold.sources.raw import RawLayer


def test_parse_degrees_accepts_only_decimal_numbers(spark):
    valid_cases = {
        "-33,41": -33.41,
        " 150.6  ": 150.6,
        "+7": 7.0,
        ",5": 0.5,
        "12,": 12.0,
    }
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1,2,3", "1 2", "12d", "0x1p3", "-", "12\n"]
    )
    df = spark.createDataFrame(
        [(cell,) for cell in [*valid_cases, *invalid_cases]], "cell STRING"
    )
    assert dict(to_sorted_tuples(df.select("cell", parse_degrees("cell")))) == {
        **valid_cases,
        **invalid_cases,
    }


def test_city_file_is_read_with_built_in_timezones(spark, tmp_path):
    lines = [
        "id;city;lat;lng",
        "1;Hobart;-42,88;147,33",
        '2;"Perth;North";-31,9;115,8',
        "3;;1;1",
        "4;Perth;-31,9;",
    ]
    (tmp_path / "geo_cities.csv").write_text("\r\n".join(lines))
    cities_df = RawLayer.in_folder(spark, str(tmp_path)).cities()
    assert to_sorted_tuples(cities_df, "city", "lat", "timezone", "short_timezone") == [
        ("Hobart", -42.88, "Australia/Hobart", "Australia/Sydney"),
        ("Perth;North", -31.9, "Australia/Sydney", "Australia/Sydney"),
    ]


def test_built_in_timezone_map_has_unique_cities_and_valid_timezones(spark):
    local_times_df = read_timezones(spark, None).withColumn(
        "clock", local_time("TIMESTAMP_NTZ '2022-07-01 00:00:00'")
    )
    rows = to_sorted_tuples(local_times_df, "city", "clock")
    assert len(dict(rows)) == len(rows) == 17
    assert {f"{local_ts:%H:%M}" for _, local_ts in rows} == {"08:00", "09:30", "10:00"}


def test_raw_city_values_round_trip_through_file_format(raw_of):
    names = [
        "",
        " ",
        'say "when"',
        "two\nlines",
        "cr\rlf\r\n",
        "\ttab\t",
        "back\\slash",
        "#comment",
        "id",
    ]
    raw = raw_of(
        cities=[
            *awkward.CITIES,
            *((f"9{n}", name, "1", "1") for n, name in enumerate(names)),
        ]
    )
    assert_same_rows(raw.with_frozen_cities().city_cells(), raw.city_cells())


def test_invalid_rows_are_quarantined_with_raw_values(raw_of, output):
    raw = raw_of(cities=awkward.CITIES)
    write_city_directory(raw, output)
    assert to_sorted_tuples(raw.spark.read.parquet(f"{output}/rejected")) == list(
        awkward.CITIES[-5:]
    )


def test_missing_table_error_includes_table_name(raw_of):
    with pytest.raises(FileNotFoundError, match="places"):
        replace(raw_of(), places_path=None).places()


@pytest.mark.parametrize(
    ("cell", "name"),
    [('"The ""Old""; Inn"', 'The "Old"; Inn'), ('"Two\nlines"', "Two\nlines")],
)
def test_place_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, cell, name
):
    session = spark.newSession()
    cells = [cell, '""', "", " padded "] * 100
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = (
        f"{place_id};{place};-33,5;151,2\n"
        for place_id, place in enumerate(cells, 1000)
    )
    (tmp_path / "geo_places.csv").write_text("".join(["id;place;lat;lng\n", *rows]))
    places_df = RawLayer.in_folder(session, str(tmp_path)).places()
    # An unquoted empty field is read as null and invalidates the row; a quoted empty string is a valid name.
    assert [place for _, place in to_sorted_tuples(places_df, "place_id", "place")] == [
        name,
        "",
        " padded ",
    ] * 100
    assert (places_df.selectExpr("spark_partition_id()").distinct().count() == 1) == (
        "\n" in name
    )
