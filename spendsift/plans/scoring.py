"""Batch scoring of new transactions with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendsift.models.classifier import Classifier
from spendsift.models.families import LINEAR_SVM
from spendsift.operators.cleaning import (
    validation_error_flags,
    is_valid,
    parse_bank_cells,
)
from spendsift.sources.filesystem import is_complete
from spendsift.sources.tables import read_table, write_table
from spendsift.workspace import new_scratch_path, short_scans


def load_or_train_classifier(
    spark: SparkSession, data_dir: str, out_dir: str, model_dir: str | None
) -> Classifier:
    """Load the model from ``model_dir`` if given, else from ``out_dir`` (training a linear SVM if it is missing)."""
    if model_dir is None:
        model_dir = f"{out_dir}/model"
        if not is_complete(spark, model_dir):
            Classifier.fit(read_table(spark, data_dir, "train_set"), LINEAR_SVM).save(
                model_dir
            )
    return Classifier.load(spark, model_dir)


def score_bank_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Clean the raw bank feed and score it with a saved model. Invalid rows get a null prediction.

    The feed's labels are ignored and nothing is fitted on the feed. If ``model_dir`` is not given, the first
    run trains a linear SVM and saves it as ``model``. Writes ``scored_rows`` with the partitions
    ``outcome=scored`` and ``outcome=set_aside``, including validation error flags for each row.
    """
    out_dir = out_dir or new_scratch_path(spark, "scoring")
    cleaned_df = parse_bank_cells(
        read_table(spark, data_dir, "bank_feed").drop("category")
    )
    is_valid_row = is_valid(labelled=False)
    with short_scans(spark):
        classifier = load_or_train_classifier(spark, data_dir, out_dir, model_dir)
        scored_df = classifier.predict(cleaned_df).select(
            "row_no",
            when(is_valid_row, col("predicted")).alias("predicted"),
            *(
                flag.alias(name)
                for name, flag in validation_error_flags(labelled=False).items()
            ),
            when(is_valid_row, "scored").otherwise("set_aside").alias("outcome"),
        )
        return write_table(scored_df, out_dir, "scored_rows", ["outcome"]).select(
            "row_no", "predicted"
        )
