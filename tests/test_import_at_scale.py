"""Tests for log import shuffle volume and for ID assignment on days too large for a single task."""

import pytest

from tests.support.results import assert_same_rows, to_sorted_tuples
from tests.support.tables import SYDNEY, message, write_table
from tests.support.traffic import collect_row_metrics, traffic, without_broadcasts
from wayfold.plans.lake.importing import import_log
from wayfold.sources import schemas
from wayfold.sources.raw import RawLayer

EVENTS = [message(user, f"2022-03-0{1 + user % 2}", SYDNEY) for user in range(200)]


def run_import(session, folder, rows):
    write_table(folder / "raw" / "log.parquet", schemas.EVENT_LOG[1:], rows)
    return import_log(
        RawLayer(session, events_path=str(folder / "raw")), str(folder / "lake")
    )


def test_import_shuffles_log_once(spark, tmp_path):
    with traffic() as metrics:
        metrics.update(
            collect_row_metrics(
                run_import(without_broadcasts(spark), tmp_path, EVENTS + EVENTS[:3])
            )
        )
    assert metrics["shuffled"] < 1.5 * len(EVENTS)


@pytest.mark.parametrize("repeats", [1, 30])
def test_splitting_a_day_into_blocks_preserves_ids(spark, cramped, tmp_path, repeats):
    rows = EVENTS + EVENTS[:1] * repeats
    split_df = run_import(cramped, tmp_path / "cut", rows)
    assert to_sorted_tuples(
        split_df.filter("copies > 1"), "message_from", "copies"
    ) == [(0, repeats + 1)]
    assert_same_rows(split_df, run_import(spark, tmp_path / "whole", rows))
