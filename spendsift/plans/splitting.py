"""Train/test splits, cross-validation folds, and validation of externally created splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from spendsift.operators.splitting import (
    DEFAULT_FOLDS,
    DEFAULT_TEST_SIZE,
    with_folds,
    with_split,
)
from spendsift.schemas import BUSINESS_KEY, DEFAULT_SEED
from spendsift.sources.tables import read_table, write_table
from spendsift.workspace import run_concurrently, new_scratch_path


def read_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test tables, raising a descriptive error if either is missing."""
    return read_table(spark, data_dir, "train_set"), read_table(
        spark, data_dir, "test_set"
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both splits, tagging each row with its ``split``. Missing columns are filled with null."""
    tagged_train_df = train_df.withColumn("split", lit("train"))
    tagged_test_df = test_df.withColumn("split", lit("test"))
    return tagged_train_df.unionByName(tagged_test_df, allowMissingColumns=True)


def write_splits(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``train_set`` and ``test_set`` based on the ``split`` column, and return the stored rows."""

    def write_split(split: str) -> DataFrame:
        return write_table(
            df.where(col("split") == split).drop("split"), out_dir, f"{split}_set"
        )

    return union_splits(
        *run_concurrently(
            df.sparkSession, partial(write_split, "train"), partial(write_split, "test")
        )
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a stratified split of the ledger with exact per-class counts, deterministic for a given seed.

    Warns and skips stratification if any class has only one row. Writes ``train_set`` and ``test_set``.
    """
    split_df = with_split(read_table(spark, data_dir, "ledger"), test_size, seed)
    return write_splits(split_df, out_dir or new_scratch_path(spark, "split")).select(
        "txn_id", "category", "split"
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign the training rows to stratified folds of equal size."""
    return with_folds(read_table(spark, data_dir, "train_set"), folds, seed).select(
        "txn_id", "category", "fold_no"
    )


def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare split sizes per class and count test rows whose business key also occurs in training."""
    is_test = col("split") == "test"
    # Duplicates are aggregated first, so each window partition has at most one row per class.
    is_in_train = F.sum("train_rows").over(Window.partitionBy(*BUSINESS_KEY)) > 0
    return (
        union_splits(*read_splits(spark, data_dir))
        .groupBy(*BUSINESS_KEY, "category")
        .agg(
            count_if(~is_test).alias("train_rows"), count_if(is_test).alias("test_rows")
        )
        .withColumn("shared_rows", when(is_in_train, col("test_rows")).otherwise(0))
        .groupBy("category")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            (F.sum("test_rows") / (F.sum("train_rows") + F.sum("test_rows"))).alias(
                "test_share"
            ),
            F.sum("shared_rows").alias("shared_rows"),
        )
    )
