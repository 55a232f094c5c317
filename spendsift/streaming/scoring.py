"""Streaming inference with a saved model, and quality monitoring of logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendsift.functions.numbers import integer_divide
from spendsift.operators.metrics import (
    logged_confusion_counts,
    overall_scores,
    clean_prediction_log,
)
from spendsift.plans.scoring import load_or_train_classifier
from spendsift.schemas import TABLE_SCHEMAS
from spendsift.sources.stored_table import StoredTable
from spendsift.sources.tables import stream_table
from spendsift.streaming.running import (
    add_batch_counts,
    append_batch,
    read_appended,
    run_stream,
)
from spendsift.workspace import cached, new_scratch_path, materialize_summary

_PREDICTION_SCHEMA = "txn_id bigint, category string, predicted string"
_SEEN_SCHEMA = f"{TABLE_SCHEMAS['prediction_log']}, batch_id bigint"
_COUNTS_SCHEMA = "run_id bigint, true_category string, predicted_category string, row_count bigint, last_batch bigint"
_RUN_METRICS = ("accuracy", "precision_macro", "recall_macro", "f1_macro", "composite")
_METRICS_SCHEMA = "run_id bigint, row_count bigint, " + ", ".join(
    f"{name} double" for name in _RUN_METRICS
)

# Runs logged at the same time have nearby IDs, so they share a partition.
_RUNS_PER_LOG_PARTITION = 8
_RUNS_PER_SUMMARY_PARTITION = 4_096


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    table: str = "test_set",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score cleaned transactions streamed from ``table`` with a saved model and append to ``predictions``.

    If ``model_dir`` is omitted, the first run trains a linear SVM classifier and saves it as ``model``.
    """
    out_dir = out_dir or new_scratch_path(spark, "scoring-stream")
    transactions_df = stream_table(spark, data_dir, table, files_per_batch)
    predictions_df = load_or_train_classifier(
        spark, data_dir, out_dir, model_dir
    ).predict(transactions_df)
    run_stream(
        predictions_df.select("txn_id", "category", "predicted"),
        lambda batch_df, batch_id: append_batch(
            batch_df, out_dir, "predictions", batch_id
        ),
        out_dir,
        interval,
    )
    return read_appended(spark, out_dir, "predictions", _PREDICTION_SCHEMA)


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each run's accuracy, macro-averaged metrics and composite score in ``run_metrics``.

    A retried write can produce a duplicate arbitrarily late, so rows are deduplicated against the table
    ``distinct_predictions`` rather than streaming state. Each batch limits that lookup to its own runs and
    transaction ID range, adds the new rows to ``confusion_counts``, and recomputes the metrics from those counts.
    """
    out_dir = out_dir or new_scratch_path(spark, "metrics-stream")

    def make_run_table(
        table_name: str, schema: str, runs_per_partition: int
    ) -> StoredTable:
        return StoredTable(
            spark,
            out_dir,
            table_name,
            schema,
            integer_divide(col("run_id"), runs_per_partition) % 2**16,
        )

    dedup_table = make_run_table(
        "distinct_predictions", _SEEN_SCHEMA, _RUNS_PER_LOG_PARTITION
    )
    counts_table = make_run_table(
        "confusion_counts", _COUNTS_SCHEMA, _RUNS_PER_SUMMARY_PARTITION
    )
    metrics_table = make_run_table(
        "run_metrics", _METRICS_SCHEMA, _RUNS_PER_SUMMARY_PARTITION
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize_summary(
            logged_confusion_counts(
                _deduplicate_batch(dedup_table, batch_df, batch_id), ["run_id"]
            )
        )
        add_batch_counts(
            counts_table,
            counts_df,
            ["run_id", "true_category", "predicted_category"],
            batch_id,
        )
        metrics_df = overall_scores(counts_table.read_around(counts_df), ["run_id"])
        metrics_table.upsert(
            metrics_df.select("run_id", "row_count", *_RUN_METRICS), ["run_id"]
        )

    run_stream(
        stream_table(spark, data_dir, "prediction_log", files_per_batch),
        process_batch,
        out_dir,
        interval,
    )
    return metrics_table.read()


def _deduplicate_batch(
    dedup_table: StoredTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append the batch's new rows to ``dedup_table`` and return them, including any from an earlier attempt."""
    with cached(clean_prediction_log(batch_df)) as cleaned_df:
        in_id_range = col("txn_id").between(
            *cleaned_df.agg(F.min("txn_id"), F.max("txn_id")).first()
        )
        new_df = cleaned_df.join(
            dedup_table.read_around(cleaned_df).where(in_id_range),
            cleaned_df.columns,
            "left_anti",
        )
        dedup_table.append(new_df.withColumn("batch_id", lit(batch_id).cast("bigint")))
        return dedup_table.read_around(cleaned_df).where(col("batch_id") == batch_id)
