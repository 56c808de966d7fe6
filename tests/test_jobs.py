"""Check that jobs match their SQL specifications and that reruns are idempotent."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from concurrent.futures import Future

import pytest

from sluicebox.registry import get_all_jobs
from sluicebox.specifications import specification
from tests.comparing import assert_tables_equal, collect_arrow, run_query
from tests.running import parametrize_jobs, run_jobs_concurrently

JOBS = get_all_jobs().values()


@parametrize_jobs(*filter(specification, JOBS))
def test_job_matches_sql_specification(job, result, data_dir, empty_dir):
    assert_tables_equal(result, run_query(data_dir, specification(job)))
    assert (
        len(result) > 0 or data_dir == empty_dir
    ), "the tables give this job nothing to find"


@pytest.fixture(scope="module")
def reruns(request, spark, hostile_dir, tmp_path_factory) -> dict[Callable, Future]:
    output_dir = tmp_path_factory.mktemp("outputs")
    return run_jobs_concurrently(
        request,
        lambda job: [
            collect_arrow(
                job(spark, hostile_dir, output=f"{output_dir}/{job.__name__}")
            )
            for _ in range(2)
        ],
    )


@parametrize_jobs(
    *(job for job in JOBS if "output" in inspect.signature(job).parameters)
)
def test_rerun_with_same_output_path_is_idempotent(job, reruns):
    assert_tables_equal(*reruns[job].result())
