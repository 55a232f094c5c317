"""Parquet table I/O with declared schemas. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendsift.schemas import TABLE_SCHEMAS
from spendsift.sources.filesystem import exists, is_folder, require_path
from spendsift.workspace import local_frame


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    hint = " (build_dataset writes it)" if name in ("train_set", "test_set") else ""
    return require_path(spark, table_path(folder, name), f"table {name}{hint}")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table, raising an error if it is missing. ``schema`` is optional for tables in ``TABLE_SCHEMAS``."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(
        _require_table_path(spark, folder, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table declared in ``TABLE_SCHEMAS`` as a file stream."""
    path = _require_table_path(spark, folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob, so pass a single-file table as a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return local_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    rows: DataFrame, folder: str, name: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
