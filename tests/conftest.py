"""Shared fixtures for the Spark session, data directories and forcing large-input query plans on small inputs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortframe.scaling.scratch import CHECKPOINT_SETTING
from cohortframe.session import build_session
from tests.tables import force_large_plans, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            # Allow two attempts per task so that tests can fail the first one.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
            "spark.driver.memory": "4g",
            # The suite runs thousands of small plans, whose generated code overflows the default caches.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def study_dir() -> str:
    """Return the path to the synthetic study with about 2,000 participants."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_study_dir() -> str:
    """Return the path to the synthetic study with about 200 participants."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes lists of rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def output_dir(tmp_path: Path) -> Path:
    """Return a job output path that does not exist yet."""
    return tmp_path / "output"


@pytest.fixture
def large_plans() -> Iterator[None]:
    with force_large_plans():
        yield
