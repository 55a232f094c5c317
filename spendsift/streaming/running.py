"""Helpers for running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spendsift.sources.stored_table import StoredTable
from spendsift.sources.tables import read_if_present, table_path

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
    shuffle_partitions: int | None = None,
) -> None:
    """Process all available data and return or, given a trigger ``interval`` such as '1 minute', run until stopped.

    On restart, Spark replays the uncommitted batch with the same batch ID, so ``process_batch``
    must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    # A query copies the session config when it starts, so the override can be reverted right afterwards.
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, shuffle_partitions or original_partitions)
    try:
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(
    batch_df: DataFrame, out_dir: str, table_name: str, batch_id: int
) -> None:
    """Write a batch to its own ``batch_id`` partition. Replaying the batch overwrites that partition."""
    batch_df.write.mode("overwrite").parquet(
        f"{table_path(out_dir, table_name)}/batch_id={batch_id}"
    )


def read_appended(
    spark: SparkSession, out_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read all rows written to a table by :func:`append_batch`."""
    return read_if_present(spark, table_path(out_dir, table_name), schema).select(
        *StructType.fromDDL(schema).names
    )


def add_batch_counts(
    table: StoredTable,
    counts_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add a batch's counts to the stored totals by key, and compute the other columns with ``derive_columns``.

    The table's ``last_batch`` column prevents double counting when a batch is replayed.
    """
    existing_df = table.read_around(counts_df).select(*counts_df.columns, "last_batch")
    if (
        table.exists()
        and not existing_df.where(col("last_batch") == batch_id).isEmpty()
    ):
        return
    sums = (F.sum(name).alias(name) for name in counts_df.columns if name not in keys)
    union_df = existing_df.unionByName(
        counts_df.withColumn("last_batch", lit(batch_id))
    )
    table.replace_partitions(
        derive_columns(
            union_df.groupBy(*keys).agg(*sums, F.max("last_batch").alias("last_batch"))
        )
    )
