"""Fault injection to simulate a cluster failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from wayfold.sources import files


@contextmanager
def stopped_before_marking(ending: str) -> Iterator[None]:
    """Inject a failure before creating a marker file whose path ends with `ending`, and assert the block raises it."""
    original_touch = files.touch

    def failing_touch(spark, path):
        if path.endswith(ending):
            raise OSError("stopped by the test")
        original_touch(spark, path)

    with mock.patch.object(files, "touch", failing_touch), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
