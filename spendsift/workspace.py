"""Helpers for materializing intermediate results, tuning parallelism and limiting driver-side collects."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendsift.session import get_checkpoint_dir
from spendsift.sources.filesystem import temporary_folder

MAX_LOCAL_ROWS = 20_000

_MIN_REPARTITION_BYTES = 750_000
_MIN_BYTES_PER_CORE = 2_000_000

_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 8

Store = Callable[[DataFrame], DataFrame]

_scratch: ContextVar[Store | None] = ContextVar("scratch", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read it back, so the result survives executor loss."""
    scratch_writer = _scratch.get()
    return (
        scratch_writer(rows)
        if scratch_writer
        else _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, get_checkpoint_dir(spark), purpose) as temp_dir:
        yield lambda rows: _write_and_reload(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table materialized within the ``with`` block, including by nested calls.

    Results must be written or collected before the block exits.
    """
    with scratch_tables(spark, "scratch") as scratch_writer:
        token = _scratch.set(scratch_writer)
        try:
            yield
        finally:
            _scratch.reset(token)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_summary(
    summary_df: DataFrame, max_local: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Materialize a small aggregate as a local relation, which is cheap to reuse and join.

    Above ``max_local`` rows, falls back to a Parquet table without recomputing the aggregate.
    """
    with cached(summary_df):
        head = summary_df.limit(max_local + 1).toArrow()
        if len(head) > max_local:
            return materialize(summary_df, "summary")
    return summary_df.sparkSession.createDataFrame(head, summary_df.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}; check that the right column was given."
        )
    return collected


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with small input, which Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_compute(rows: DataFrame) -> DataFrame:
    """Repartition a mid-sized DataFrame across all cores before expensive per-row work.

    Spark splits files by size, so a few well-compressed megabytes would run on a single core.
    Tiny tables, streams, and tables that already have enough input splits are not shuffled.
    """
    if rows.isStreaming:
        return rows
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if _MIN_REPARTITION_BYTES < size_bytes < cores * _MIN_BYTES_PER_CORE
        else rows
    )


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Scan large tables with several input splits per core for actions within the ``with`` block.

    Spark targets one split per core and usually produces a few more. With expensive per-row work, those become
    stragglers that double the stage time while other cores sit idle. An existing session setting takes precedence.
    """
    if spark.conf.get(_SPLITS_SETTING, None):
        yield
        return
    spark.conf.set(
        _SPLITS_SETTING, _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_SPLITS_SETTING)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``limit`` at a time, and return their results in order."""

    def inherit_job_group(action: Callable[[], Any]) -> Callable[[], Any]:
        return inheritable_thread_target(spark)(action)

    with ThreadPoolExecutor(limit or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
