"""Jobs that handle class imbalance with class weights or SMOTE oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendsift.features.smote import SmotePlan, synthesize, with_synthetic
from spendsift.neighbors.approximate import WINDOW_ROWS
from spendsift.neighbors.classmates import DEFAULT_NEIGHBORS, EXACT, nearest_classmates
from spendsift.operators.classes import class_distribution, count_classes
from spendsift.plans.matrices import read_matrix
from spendsift.schemas import DEFAULT_SEED
from spendsift.sources.tables import read_table, write_table
from spendsift.workspace import new_scratch_path, local_frame, releasing


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, share and balanced class weight of each class in the training set."""
    return class_distribution(read_table(spark, data_dir, "train_set"))


def smote_plan(
    spark: SparkSession, data_dir: str, neighbors: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Report how many rows SMOTE would add to each class and how many neighbours it would sample from."""
    plan = SmotePlan.for_classes(
        count_classes(read_matrix(spark, data_dir), "class_code"), neighbors
    )
    rows = [
        (code, plan.sizes[code], to_add, plan.sizes[code] + to_add, plan.neighbors)
        for code, to_add in plan.to_add.items()
    ]
    schema = "class_code int, row_count bigint, to_add bigint, final_count bigint, neighbors int"
    return local_frame(spark, rows, schema)


def class_neighbors(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Find each feature row's exact nearest neighbours within its class."""
    vectors_df = read_matrix(spark, data_dir)
    return nearest_classmates(vectors_df, vectors_df.count(), count, EXACT)


def class_neighbors_approx(
    spark: SparkSession,
    data_dir: str,
    count: int = DEFAULT_NEIGHBORS,
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Find approximate nearest neighbours within each class in linear time. Reported distances are exact."""
    vectors_df = read_matrix(spark, data_dir)
    return nearest_classmates(vectors_df, vectors_df.count(), count, window)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    oversample: bool = True,
    neighbors: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Oversample every class of the feature rows to the majority class size and return the synthetic rows.

    No rows are added if ``oversample`` is false or if any class has a single row; the latter logs a warning.
    Writes ``balanced_rows``: the unchanged original rows plus the synthetic ones.
    """
    vectors_df = read_matrix(spark, data_dir)
    plan = SmotePlan.for_classes(
        count_classes(vectors_df, "class_code"), neighbors, oversample
    )
    with releasing(spark):
        synthetic_df = synthesize(vectors_df, plan, seed, window)
        balanced_df = with_synthetic(
            read_table(spark, data_dir, "feature_rows"), synthetic_df
        )
        written_df = write_table(
            balanced_df,
            out_dir or new_scratch_path(spark, "oversampled"),
            "balanced_rows",
        )
    return written_df.where(col("synthetic_no").isNotNull()).select(
        *synthetic_df.columns
    )
