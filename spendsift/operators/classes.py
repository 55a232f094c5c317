"""Class counts and balanced class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spendsift.workspace import collect_bounded

MAX_CLASSES = 100_000

# A class needs this many rows to appear on both sides of a split.
MIN_ROWS_TO_STRATIFY = 2


def count_classes(df: DataFrame, label_col: str) -> dict:
    """Return the row count for each class, sorted by class."""
    counts = dict(
        collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes")
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]:,} rows have no {label_col}; clean the table first."
        )
    return dict(sorted(counts.items()))


def class_distribution(df: DataFrame, label_col: str = "category") -> DataFrame:
    """Return each class's row count, share of all rows, balanced class weight and ``is_rare`` flag."""
    global_window = Window.partitionBy()
    row_count = col("row_count")
    total = F.sum(row_count).over(global_window)
    return (
        df.groupBy(label_col)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "share": row_count / total,
                "weight": total / (count("*").over(global_window) * row_count),
                "is_rare": row_count < MIN_ROWS_TO_STRATIFY,
            }
        )
    )
