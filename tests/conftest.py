"""Shared test fixtures: the Spark session and source table directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from martkit.session import build_session
from martkit.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTableGenerator, build_arrow_table, write_tables

# A small JVM young generation suits many short jobs on small datasets.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("martkit tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root: Path) -> str:
    """Return a directory of realistic source tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case source tables with nulls, ties and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture(params=["typical", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case source directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a DDL schema or source table name."""
    return lambda rows, schema: spark.createDataFrame(build_arrow_table(rows, schema))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse, after dropping earlier tests' schemas from the catalog."""
    for (schema,) in spark.sql("SHOW SCHEMAS").collect():
        if schema != "default" and not schema.startswith("scratch_"):
            spark.sql(f"DROP SCHEMA `{schema}` CASCADE")
    return Warehouse(spark, str(tmp_path / "ware house"))
