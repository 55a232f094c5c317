"""Helpers for processing documents with NumPy and Arrow in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import update_wrapper

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from spendsift.tasks import map_batches, map_column

BATCH_BYTES = 2**21

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to batches of sanitised text and return a column with one value per row."""
    limit_arrow_batch_size(spark)
    return map_column(spark, sanitize_text(text), func, return_type)


def map_text_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Sanitise the ``text`` column of ``df``, then map each batch to any number of rows matching ``schema``."""
    limit_arrow_batch_size(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, batches)

    update_wrapper(run, getattr(func, "func", func), assigned=["__name__"], updated=[])
    return map_batches(df.withColumn("text", sanitize_text("text")), run, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already configures a limit.

    Word and n-gram arrays use about 20x the memory of the source text, so Spark's default would let a Python
    worker exceed 1 GB. A text over the limit gets its own batch. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
