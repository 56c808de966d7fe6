from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from sluicebox.session import build_session
from tests.building import Archive, large_input_settings, write_tables
from tests.comparing import collect_arrow
from tests.marketplace import write_adversarial_marketplace
from tests.running import run_jobs_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("sluicebox-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_adversarial_marketplace(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_input_settings(spark):
        yield


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results(
    request, spark: SparkSession, data_dir: str, hostile_dir: str
) -> dict[Callable, Future]:
    """Run the jobs on each dataset and return their futures. The adversarial dataset uses the large-input code paths."""
    with large_input_settings(spark) if data_dir == hostile_dir else nullcontext():
        return run_jobs_concurrently(
            request, lambda job: collect_arrow(job(spark, data_dir))
        )


@pytest.fixture
def result(results: dict[Callable, Future], job: Callable) -> pa.Table:
    return results[job].result()


@pytest.fixture
def archive(tmp_path: Path) -> Archive:
    return Archive(tmp_path / "messages")


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")
