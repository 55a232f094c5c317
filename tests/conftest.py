"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest

from spendsift.schemas import TABLE_SCHEMAS
from spendsift.session import get_spark_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_env_folder_or_skip, read_rows, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs that finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample tables, organized by scale factor."""
    return get_env_folder_or_skip("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory):
    """Return a directory of the smallest sample tables, with edge-case rows appended in a second file."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table_name in TABLE_SCHEMAS:
        write_rows(
            tables_dir,
            table_name,
            [tuple(row.values()) for row in read_rows(samples / "sf0.001", table_name)],
        )
        write_rows(tables_dir, table_name, EDGE_CASE_ROWS.get(table_name, []))
    return str(tables_dir)


@pytest.fixture(scope="session")
def larger_dir(samples):
    """Return a directory of sample tables large enough for model training."""
    return str(samples / "sf0.01")


@pytest.fixture
def make_tables(spark, tmp_path):
    """Provide a function that appends rows to tables in a per-test data directory and returns its path."""

    def append_rows(**tables):
        for table_name, rows in tables.items():
            write_rows(tmp_path / "data", table_name, rows)
        return str(tmp_path / "data")

    return append_rows


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
