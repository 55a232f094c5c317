"""Stratified train/test splits and cross-validation folds with exact sizes.

Rows in each class are ranked by a seeded hash of the row id and split at exact ranks. Finding the hash
thresholds requires a histogram of the hashes and a sort of the few buckets that contain a boundary. Each
row is then compared with its class's thresholds, so no class is ever fully sorted or shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    dense_rank,
    shiftright,
    substring,
    when,
)

from spendsift.functions.numbers import seeded_hash
from spendsift.operators.classes import MIN_ROWS_TO_STRATIFY, count_classes
from spendsift.schemas import DEFAULT_SEED
from spendsift.workspace import local_frame, materialize_summary

logger = logging.getLogger(__name__)

DEFAULT_TEST_SIZE = 0.2
DEFAULT_FOLDS = 3


def proportional_quotas(class_sizes: Mapping, sample_size: int) -> dict:
    """Allocate ``sample_size`` rows across classes proportionally, using the largest remainder method."""
    total_rows = sum(class_sizes.values())
    quotas = {
        label: size * sample_size // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes, key=lambda label: -(class_sizes[label] * sample_size % total_rows)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def fold_quotas(class_sizes: Mapping, folds: int) -> dict:
    """Return each class's row count per fold, assigning remainders round-robin to balance fold sizes."""
    quotas, offset = {}, 0
    for label, size in class_sizes.items():
        base_size, remainder = divmod(size, folds)
        quotas[label] = [
            base_size + ((fold - offset) % folds < remainder) for fold in range(folds)
        ]
        offset += remainder
    return quotas


def with_split(
    df: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    id_col: str = "txn_id",
    label_col: str = "category",
) -> DataFrame:
    """Add ``split``: 'test' for a stratified sample of ``ceil(test_size * n)`` rows, 'train' for the rest.

    Falls back to an unstratified split if any class is too small to appear in both sets.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must be between 0 and 1, not {test_size}")
    stratum, class_sizes = col(label_col), count_classes(df, label_col)
    total_rows = sum(class_sizes.values())
    rare_classes = [
        label for label, size in class_sizes.items() if size < MIN_ROWS_TO_STRATIFY
    ]
    if rare_classes:
        logger.warning(
            "Splitting without regard to classes, since these have a single row: %s",
            rare_classes,
        )
        # A literal stratum would turn the joins below into nested loop joins.
        stratum, class_sizes = substring(label_col, 1, 0), {"": total_rows}

    quotas = proportional_quotas(
        class_sizes, math.ceil(Fraction(str(test_size)) * total_rows)
    )
    boundaries = {label: [quota] for label, quota in quotas.items()}
    split_df = _with_split_index(
        df,
        stratum,
        seeded_hash(seed, f"split {test_size}", id_col),
        boundaries,
        total_rows,
    )
    return split_df.withColumn(
        "split", when(col("part") == 0, "test").otherwise("train")
    ).drop("part")


def with_held_out(
    vectors_df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``held_out`` flag that is true for a stratified ``fraction`` of the labelled vectors."""
    split_df = with_split(vectors_df, fraction, seed, "row_id", "class_code")
    return split_df.withColumn("held_out", col("split") == "test").drop("split")


def with_folds(
    df: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a one-based ``fold_no``. Fold sizes differ by at most one, overall and within each class."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    class_sizes = count_classes(df, "category")
    boundaries = {
        label: list(accumulate(quota[:-1]))
        for label, quota in fold_quotas(class_sizes, folds).items()
    }
    split_df = _with_split_index(
        df,
        col("category"),
        seeded_hash(seed, "fold", "txn_id"),
        boundaries,
        sum(class_sizes.values()),
    )
    return split_df.withColumn("fold_no", col("part") + 1).drop("part")


def _with_split_index(
    df: DataFrame,
    stratum: Column,
    row_hash: Column,
    boundaries: Mapping,
    total_rows: int,
) -> DataFrame:
    """Add ``part``: the number of ``boundaries`` at or below the row's zero-based rank in its stratum.

    Hashing a single 64-bit id is collision-free, so distinct rows never tie.
    """
    hashed_df = df.withColumns({"stratum": stratum.cast("string"), "draw": row_hash})
    # About sqrt(n) buckets of about sqrt(n) rows keep both the histogram and each sort small.
    bucket_bits = max(total_rows.bit_length() // 2 - 2, 1)
    bucketed_df = hashed_df.select(
        "stratum", "draw", shiftright("draw", 64 - bucket_bits).alias("bucket")
    )
    ranks = [
        (str(label), rank)
        for label, class_boundaries in boundaries.items()
        for rank in class_boundaries
    ]
    positions_df = _locate_ranks(
        bucketed_df, local_frame(df.sparkSession, ranks, "stratum string, rank bigint")
    )

    reached_thresholds = F.filter(
        coalesce("thresholds", array()), lambda threshold: threshold <= col("draw")
    )
    return hashed_df.join(
        _get_rank_thresholds(bucketed_df, positions_df), "stratum", "left"
    ).select(*df.columns, F.size(reached_thresholds).alias("part"))


def _locate_ranks(bucketed_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Map each stratum's ``rank`` to its ``bucket`` and its one-based position (``place``) in that bucket."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bucket")
    )
    return materialize_summary(
        bucketed_df.groupBy("stratum", "bucket")
        .count()
        .withColumn("rows_before", cumulative_count - col("count"))
        .join(ranks_df, "stratum")
        .withColumn("place", col("rank") - col("rows_before") + 1)
        .where(col("place").between(1, col("count")))
        .select("stratum", "bucket", "place")
    )


def _get_rank_thresholds(bucketed_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return each stratum's ``thresholds``: the hash values at the given bucket positions."""
    bucket_window = Window.partitionBy("stratum", "bucket", "place").orderBy("draw")
    return materialize_summary(
        bucketed_df.join(positions_df, ["stratum", "bucket"])
        .withColumn("found", dense_rank().over(bucket_window))
        .where(col("found") == col("place"))
        .groupBy("stratum")
        .agg(collect_list("draw").alias("thresholds"))
    )
