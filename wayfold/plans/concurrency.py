"""Concurrent execution of independent job steps that are each too small to saturate a cluster."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run the steps in a thread pool and return their results in argument order.

    The steps share the caller's scratch space, and all of them finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]
