"""Ranks, row numbers and running totals computed without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    length,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from spendsift.workspace import materialize, materialize_summary


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the most frequent value, breaking ties in ascending code point order."""
    return min_by(value_col, struct(-F.col(count_col), value_col))


def part_file_sort_key() -> Column:
    """Return a sort key for a row's source file that matches the partition order at write time."""
    file_name = F.col("_metadata.file_name")
    return struct(length(file_name).alias("length"), file_name.alias("name"))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned into sorted files. Each row number is the row's index within its file plus
    the row count of all preceding files, so it is stable across task retries.
    """
    return number_stored_rows(materialize(df.orderBy(*order_by), "sorted"), output_col)


def number_stored_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based row number to a Parquet table in storage order."""
    indexed_df = df.select(
        "*",
        part_file_sort_key().alias("chunk"),
        F.col("_metadata.row_index").alias("index"),
    )
    return number_across_chunks(indexed_df).select(
        *df.columns, F.col("number").alias(output_col)
    )


def number_records(df: DataFrame, file_order: Column, output_col: str) -> DataFrame:
    """Add a 0-based row number to a CSV scan, ordered by file and then by line.

    Each file split is read sequentially by one task, so its records get consecutive IDs. They are
    materialised immediately because another scan might split the files differently.
    """
    file_split = struct(file_order.alias("file"), F.col("_metadata.file_block_start"))
    indexed_df = df.select(
        "*", file_split.alias("chunk"), monotonically_increasing_id().alias("index")
    )
    return number_across_chunks(materialize(indexed_df, "records")).select(
        *df.columns, F.col("number").alias(output_col)
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: str, *value_cols: str
) -> DataFrame:
    """Add per-group ``running_<col>`` (ordered by ``order_by``) and ``total_<col>`` sums for each value column.

    A large group spans many sorted files. Running totals are computed per file, then offset by the
    group's totals from the preceding files.
    """
    sorted_df = materialize(df.orderBy(*group_cols, order_by), "sorted").withColumn(
        "chunk", part_file_sort_key()
    )
    chunk_keys = [*group_cols, "chunk"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sorted_df.groupBy(*chunk_keys)
        .agg(*(F.sum(col).alias(col) for col in value_cols))
        .select(
            *chunk_keys,
            struct(
                *(_chunk_offset(group_window, col).alias(col) for col in value_cols)
            ).alias("start"),
            *(
                F.sum(col).over(group_window).alias(f"total_{col}")
                for col in value_cols
            ),
        )
    )
    running_window = Window.partitionBy(*chunk_keys).orderBy(order_by)
    running_totals = {
        f"running_{col}": F.col("start")[col] + F.sum(col).over(running_window)
        for col in value_cols
    }
    return (
        sorted_df.join(materialize_summary(offsets), chunk_keys)
        .withColumns(running_totals)
        .drop("chunk", "start")
    )


def number_across_chunks(df: DataFrame) -> DataFrame:
    """Add a global row ``number`` from an ``index`` that is consecutive within each ``chunk``."""
    chunk_stats = df.groupBy("chunk").agg(
        count("*").alias("size"), F.min("index").alias("first")
    )
    offsets = chunk_stats.select(
        "chunk", (_chunk_offset(Window.partitionBy()) - F.col("first")).alias("shift")
    )
    return df.join(materialize_summary(offsets), "chunk").withColumn(
        "number", F.col("index") + F.col("shift")
    )


def _chunk_offset(window: WindowSpec, size_col: str = "size") -> Column:
    """Sum ``size_col`` over the preceding chunks. Expects one row per chunk."""
    return F.sum(size_col).over(window.orderBy("chunk")) - F.col(size_col)
