"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.support.results import to_sorted_tuples
from tests.support.tables import PERTH, SYDNEY, message, north_of
from wayfold import cli
from wayfold.catalog import reports


@pytest.fixture
def run(spark, folder_of, output):
    folder = folder_of(
        message(1, "2022-03-01", SYDNEY),
        message(1, "2022-03-05", PERTH),
        message(2, "2022-03-09", north_of(PERTH, 3)),
    )
    return lambda *args: cli.main([*args, "--input", folder, "--output", output], spark)


def test_mart_accepts_date_range_and_custom_city_file(spark, run, output, tmp_path):
    (tmp_path / "cities.csv").write_text(
        "id;city;lat;lng\n1;East;-30;150\n2;West;-30;120\n"
    )
    run(
        "user-mart",
        "--from",
        "2022-03-02",
        "--to",
        "2022-03-05",
        "--cities",
        str(tmp_path / "cities.csv"),
    )
    assert to_sorted_tuples(spark.read.parquet(output), "user_id", "travel_array") == [
        (1, ["West"])
    ]


def test_refresh_shows_control_totals(run, capsys):
    run("refresh", "--show", "3")
    assert "zone_mart" in capsys.readouterr().out


def test_report_accepts_parameters_and_writes_output(spark, run, output):
    run("report", "near_pairs", "--radius-km", "5")
    assert to_sorted_tuples(spark.read.parquet(output)) == [(1, 2, pytest.approx(3))]


def test_stream_processes_backlog_publishes_and_terminates(
    spark, run, capsys, tmp_path
):
    run(
        "stream",
        "current-city",
        "--show",
        "5",
        "--publish-to",
        str(tmp_path / "published"),
    )
    assert capsys.readouterr().out.count("Perth") == 2
    assert (
        to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "published/mart=CurrentCity")), "act_city"
        )
        == [("Perth",)] * 2
    )


@pytest.mark.parametrize("command", [["user-mart"], ["report", "near_pairs"]])
def test_rejects_output_path_containing_an_input(spark, folder_of, command):
    folder = folder_of(message(1, "2022-03-01", SYDNEY))
    with pytest.raises(ValueError, match="holds the input"):
        cli.main(
            [*command, "--input", folder, "--output", f"file://{folder}/marts/../"],
            spark,
        )
    assert Path(folder, "geo_events.parquet").exists()


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE)) == set(reports())


@pytest.mark.parametrize(
    ("command", "names"),
    [([], cli.JOBS), (["stream"], cli.STREAMS), (["report"], reports())],
)
def test_help_lists_all_subcommands(command, names, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0
    assert set(names) <= set(capsys.readouterr().out.split())
