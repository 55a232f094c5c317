"""Helpers for running this library's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import gc
import io
import pickle
import threading
import zipfile
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from typing import Any, Iterator
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from spendsift.sources.filesystem import qualify_path, write_bytes
from spendsift.workspace import new_scratch_path

MAX_BROADCAST_BYTES = 2**30

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = threading.Lock()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches, producing batches that match ``schema``."""
    distribute_package(rows.sparkSession)

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        yield from function(batches)
        release_memory()

    return rows.mapInArrow(_copy_function_name(function, wrapper), schema)


def map_column(
    spark: SparkSession,
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``function`` to ``column`` as an Arrow UDF, one batch at a time."""
    distribute_package(spark)

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        freeze_imports()
        yield from map(function, batches)
        release_memory()

    return arrow_udf(_copy_function_name(function, wrapper), result_type)(column)


def serialized_size(value: Any) -> int:
    """Return the pickled size of ``value`` in bytes, including out-of-band buffers."""
    buffers: list[pickle.PickleBuffer] = []
    payload = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    return len(payload) + sum(memoryview(buffer).nbytes for buffer in buffers)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model or lookup table, raising ``ValueError`` if it exceeds ``MAX_BROADCAST_BYTES``."""
    size = serialized_size(value)
    if size > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"The model takes {size:,} bytes, more than the {MAX_BROADCAST_BYTES:,} that a task may hold; "
            "use fewer features, trees or candidates."
        )
    return spark.sparkContext.broadcast(value)


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Create a broadcast variable with :func:`broadcast` and destroy it when the ``with`` block exits."""
    broadcast_var = broadcast(spark, value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it only needs to be installed on the driver."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
        _contexts_with_package.add(spark.sparkContext)


def _copy_function_name(function: Callable, wrapper: Callable) -> Callable:
    """Copy the name of ``function``, which may be a partial, to ``wrapper`` so it appears in query plans."""
    wrapper.__name__ = getattr(function, "func", function).__name__
    return wrapper


def freeze_imports() -> None:
    """Exclude already imported modules from garbage collection in a Python worker.

    A reused worker runs GC after every task, and traversing the modules takes longer than a short training pass.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def release_memory() -> None:
    """Release unused Arrow pool memory after a task or pass, so the process does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
