"""Spark session and data directory fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from courtstar.session import RECOMMENDED_SETTINGS
from tests.compare import DATASETS
from tests.tables import write_edge_case_tables, write_tables

# Force large-table query plans on small tables: no broadcast joins, and multiple partitions.
_LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        **RECOMMENDED_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark) -> SparkSession:
    session = spark.newSession()
    for name, value in _LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "spark_as_if_large"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


class QueryCase(NamedTuple):
    """The Spark session and data directory passed to a query."""

    spark: SparkSession
    data_dir: str


@pytest.fixture(params=DATASETS)
def case(request) -> QueryCase:
    return QueryCase(
        *map(request.getfixturevalue, [DATASETS[request.param], request.param])
    )
