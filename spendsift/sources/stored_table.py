"""Crash-safe updates to a plain partitioned Parquet table."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from spendsift.sources.filesystem import (
    exists,
    is_complete,
    mark_complete,
    mark_incomplete,
)
from spendsift.sources.tables import read_if_present, table_path
from spendsift.workspace import collect_bounded

_PART = "part"

# Enough for monthly partitions across all four-digit years (120,000 months).
_MAX_PARTS = 200_000


def month_partition_key(date_col: str) -> Column:
    """Return a yyyyMM integer partition key, such as 202403."""
    return year(date_col) * 100 + month(date_col)


class StoredTable:
    """A single-writer Parquet table, partitioned by an integer expression.

    Updates rewrite only the affected partitions. The new data is fully written to a staging
    directory before it is copied into the table, so an interrupted copy can be retried.
    The retry happens automatically when the table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partition: Column,
    ):
        self._spark = spark
        self._path = table_path(folder, name)
        self._staging = f"{self._path}.staging"
        self._schema = f"{schema}, {_PART} int"
        self._partition = partition.cast("int")
        self._publish_staged()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return exists(self._spark, self._path)

    def load_once(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial load, unless a previous run already completed it."""
        if not is_complete(self._spark, self._path):
            self._arranged(rows).write.mode("overwrite").partitionBy(_PART).parquet(
                self._path
            )
            mark_complete(self._spark, self._path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_if_present(self._spark, self._path, self._schema).drop(_PART)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read_partitions(self._partitions_of(rows) if self.exists() else [])

    def read_partitions(self, partitions: Sequence[int]) -> DataFrame:
        """Read only the given partitions."""
        return (
            read_if_present(self._spark, self._path, self._schema)
            .where(col(_PART).isin(partitions))
            .drop(_PART)
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table. Not idempotent: on retry, pass only rows that are not yet stored."""
        # A killed write leaves completed task files behind, which a later write with the same
        # attempt ID would commit along with its own.
        writer = self._arranged(rows).write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(_PART).parquet(self._path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the affected partitions with ``rows``."""
        self._arranged(rows).write.mode("overwrite").parquet(self._staging)
        mark_complete(self._spark, self._staging)
        self._publish_staged()

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` by ``keys``. Rows with the same keys must map to the same partition."""
        if self.exists():
            unchanged = self.read_around(rows).join(
                rows.select(*keys), list(keys), "left_anti"
            )
            self.replace_partitions(rows.unionByName(unchanged))
        else:
            self.append(rows)

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return [
            part
            for (part,) in collect_bounded(
                rows.select(self._partition).distinct(), _MAX_PARTS, "partitions"
            )
        ]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        return rows.withColumn(_PART, self._partition).hint("rebalance", _PART)

    def _publish_staged(self) -> None:
        if not is_complete(self._spark, self._staging):
            return
        staged = self._spark.read.schema(self._schema).parquet(self._staging)
        writer = staged.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_PART).parquet(self._path)
        mark_incomplete(self._spark, self._staging)
