"""Helpers for parametrizing tests by job and running those jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def parametrize_jobs(*jobs: Callable) -> pytest.MarkDecorator:
    """Parametrize a test by job. The ``result`` fixture provides that job's output."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[Callable, Future]:
    """Call ``run_job`` once per job needed by the selected tests that use the requesting fixture.

    Jobs this small spend most of their time waiting, so they run in a thread pool.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }
