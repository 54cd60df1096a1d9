"""Pytest fixtures for the Spark session and the test table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward as made_up
from visionframe.runtime import build_session, session_setting
from visionframe.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("visionframe tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Make small data behave like large data: many partitions, many Arrow batches and no automatic broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    made_up.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table except checkpoints is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        made_up.write_table(
            folder, name, made_up.build_rows(name) if name == "checkpoints" else []
        )
    return str(folder)
