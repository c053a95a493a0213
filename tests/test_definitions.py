"""Tests that reports match their SQL definitions on sample data, edge-case data with low limits, and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from wayfold import definitions
from wayfold.catalog import reports

REPORTS_WITH_SQL = sorted(definitions.names() & set(reports()))
REPORTS_WITHOUT_SQL = sorted(set(reports()) - definitions.names())


@pytest.fixture(scope="module")
def results(request, spark, cramped):
    """Yield futures for the selected tests, keyed by (report, tables). Small jobs mostly wait, so run concurrently."""

    def run_report(name, tables, folder):
        return reports()[name](
            cramped if tables == "awkward_tables" else spark, folder
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(
            run_report, name, tables, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_report_without_sql_definition_is_empty_on_empty_input(results, name, tables):
    # The publication report has one row for each of the three marts, even if they are empty.
    assert len(results[name, tables].result()) == (
        3 if name == "mart_publication" else 0
    )
