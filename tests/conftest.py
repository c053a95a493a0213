"""Shared SparkSession and raw table fixtures. `TEST_DATA_DIR` points to the sample table directory."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest

from tests.support import awkward, tables
from wayfold.limits import Limit
from wayfold.session import build_session
from wayfold.sources.raw import RawLayer

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone that observes daylight saving time. Results must not depend on this time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with limits low enough that small inputs exercise the code paths for very large groups."""
    session = spark.newSession()
    for limit in Limit:
        if limit is not Limit.LISTED_CITIES:
            session.conf.set(limit.setting, "24" if limit is Limit.WINDOW_ROWS else "6")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    """Path to a dataset large enough to evaluate estimates and predictions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data():
    return awkward.EdgeCaseData()


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, awkward_data):
    data_dir = tmp_path_factory.mktemp("awkward")
    return tables.write_tables(
        data_dir,
        awkward_data.events,
        awkward.CITIES,
        awkward_data.inbox,
        awkward_data.places,
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path):
    """Factory that writes test events and any other tables to a new directory and returns its path."""
    counter = itertools.count()
    return lambda *events, **other_tables: tables.write_tables(
        tmp_path / f"raw-{next(counter)}", events, **other_tables
    )


@pytest.fixture
def raw_of(spark, folder_of):
    """Factory that writes tables with `folder_of` and returns them as a `RawLayer`."""
    return lambda *events, **other_tables: RawLayer.in_folder(
        spark, folder_of(*events, **other_tables)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
