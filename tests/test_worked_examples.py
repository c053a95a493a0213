"""Compare reports with hand-computed results to catch logic errors shared by a report and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.results import to_sorted_tuples
from tests.support.tables import write_tables
from tests.support.worked_examples import EXAMPLES
from wayfold.catalog import reports


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected tests by report name. Small jobs mostly wait, so they run concurrently."""

    def run_report(name, folder):
        return reports()[name](
            spark, write_tables(folder, EXAMPLES[name].log, **EXAMPLES[name].tables)
        ).toArrow()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_worked_example(results, name):
    example = EXAMPLES[name]
    expected = [
        tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in row)
        for row in example.rows
    ]
    assert (
        to_sorted_tuples(results[name].result(), *example.columns.split()) == expected
    )
