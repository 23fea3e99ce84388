"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support.worked import make_query_runner
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local SparkSession that retries a failed task once, to mimic retries on a cluster."""
    conf = {
        "spark.driver.memory": "6g",
        # The tests run many tiny queries, for which the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.sql.shuffle.partitions": "4",
        # Opening files dominates the cost of small writes, so parallelise those across cores too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic dataset with about a thousand customers."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a dataset ten times the size of ``sample``, for behaviour only visible at scale."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with ties, duplicates, nulls and malformed payloads."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sessions_by_folder(spark, sample, odd, empty) -> dict[str, SparkSession]:
    """One session per dataset, each with a different time zone that must not affect results."""
    time_zones = {sample: "Asia/Kathmandu", odd: "America/St_Johns", empty: "UTC"}
    sessions = {data_dir: spark.newSession() for data_dir in time_zones}
    for data_dir, time_zone in time_zones.items():
        sessions[data_dir].conf.set("spark.sql.session.timeZone", time_zone)
    return sessions


@pytest.fixture
def answer(spark, tmp_path) -> Callable[..., list[str]]:
    """A function that runs a query on the given rows and returns each result row as a string."""
    return make_query_runner(spark, tmp_path)
