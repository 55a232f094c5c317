"""Summary statistics for cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, row_number

from spendsift.operators.ranking import top_per_group
from spendsift.schemas import BANK, FINANCE


def count_rows(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``row_count`` for each group."""
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


def summarize_classes(transactions: DataFrame) -> DataFrame:
    """Count rows per source and class, with each class's rank within its source in ``place``."""
    rank_window = Window.partitionBy("source_name").orderBy(
        desc("row_count"), asc_nulls_last("category")
    )
    counts = count_rows(transactions, "source_name", "category")
    return counts.withColumn("place", row_number().over(rank_window))


def classes_by_source(transactions: DataFrame) -> DataFrame:
    """Return each class's total row count, share of all rows and row count per feed."""
    counts = transactions.groupBy("category").agg(
        count("*").alias("row_count"),
        count_if(col("source_name") == FINANCE).alias("finance_rows"),
        count_if(col("source_name") == BANK).alias("bank_rows"),
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        "category", "row_count", share.alias("share"), "finance_rows", "bank_rows"
    )


def get_top_descriptions(transactions: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent descriptions per class, breaking ties in ascending code point order."""
    counts = count_rows(
        transactions.where(col("description").isNotNull()), "category", "description"
    )
    ranked_df = top_per_group(
        counts, ["category"], [desc("row_count"), "description"], limit
    )
    return ranked_df.select("category", "place", "description", "row_count")
