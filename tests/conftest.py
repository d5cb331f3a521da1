from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.sinks import KeyedTable, ParquetSink, Table
from millrace.streaming import Run
from tests.unruly import write_dirty_fleet_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.shuffle.partitions", "2")
        # Results must not depend on the time zone. This one has a half-hour offset and a DST transition in March.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Let the many short-lived streaming queries reuse generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Path to a dataset with two weeks of messages from about 50 devices."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_fleet() -> str:
    """Path to a dataset with ten times as many devices as `small_fleet`, for estimation and model tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unruly_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a few hundred synthetic messages per topic, including ties and out-of-order or malformed records."""
    return write_dirty_fleet_data(tmp_path_factory.mktemp("unruly"))


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs a job until its backlog is consumed. Later calls resume from the checkpoint."""

    def run_once(job, *args, console=False, **kwargs):
        with Run(spark, tmp_path / "checkpoint", console=console) as run:
            job(run, *args, **kwargs)
        return run

    return run_once


@pytest.fixture
def sink(spark, tmp_path):
    return ParquetSink(spark, tmp_path / "sink")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name="table": Table(spark, tmp_path / name)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "keyed")
