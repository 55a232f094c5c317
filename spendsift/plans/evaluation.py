"""Jobs that evaluate previous training runs from their logged predictions.

Log rows with a null true or predicted class are ignored, and duplicates from retried writes are removed. A run
with a fold number is one fold of a grid search; a run without one was scored on a held-out test split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    rank,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from spendsift.functions.numbers import safe_divide
from spendsift.operators import metrics
from spendsift.operators.classes import count_classes
from spendsift.plans.scorecards import (
    write_classification_report,
    write_confusion_matrix,
)
from spendsift.sources.reports import write_json
from spendsift.sources.tables import read_table
from spendsift.workspace import (
    run_concurrently,
    new_scratch_path,
    materialize,
    materialize_summary,
)

RUN_KEYS = ["run_id"]

# Round scores before ranking so that floating-point summation order cannot break a tie.
_RANKING_DECIMALS = 9

# Chi-square critical value for one degree of freedom at the 5% significance level.
_CRITICAL_CHI_SQUARE = 3.841


def _read_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    runs_df: DataFrame | None = None,
    *group_cols: str,
) -> DataFrame:
    """Return confusion counts per run, optionally filtering the log to ``runs_df`` before the shuffle."""
    log_df = read_table(spark, data_dir, "prediction_log")
    if runs_df is not None:
        log_df = log_df.join(runs_df, RUN_KEYS, "left_semi")
    return metrics.logged_confusion_counts(
        metrics.clean_prediction_log(log_df), [*RUN_KEYS, *group_cols]
    )


def _read_test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = read_table(spark, data_dir, "model_runs")
    return runs_df.where(col("fold_no").isNull()).select(
        "run_id", "model_name", "denoised"
    )


def model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, macro and weighted scores and the composite score of every logged run.

    Writes ``run_metrics``: one JSON document per run, with its settings and its per-class scores.
    """
    scores_df = metrics.scores_with_classes(
        _read_confusion_counts(spark, data_dir), RUN_KEYS
    )
    run_metrics_df = materialize_summary(
        scores_df.join(read_table(spark, data_dir, "model_runs"), RUN_KEYS, "left")
    )
    write_json(
        run_metrics_df,
        f"{out_dir or new_scratch_path(spark, 'evaluation')}/run_metrics",
        RUN_KEYS,
    )
    return run_metrics_df.select(
        "run_id",
        "model_name",
        "row_count",
        *metrics.OVERALL_METRICS,
        "train_seconds",
        "predict_seconds",
    )


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per class and run, plus three summary rows per run.

    Writes ``classification_report``: one CSV file per run.
    """
    report_df = materialize_summary(
        metrics.report_lines(_read_confusion_counts(spark, data_dir), RUN_KEYS)
    )
    write_classification_report(
        report_df, out_dir or new_scratch_path(spark, "evaluation"), RUN_KEYS
    )
    return report_df


def confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each run's confusion matrix over all classes in the taxonomy.

    Writes ``confusion_matrix``: one CSV file per run, containing a square matrix.
    """
    classes, counts_df = run_concurrently(
        spark,
        lambda: list(
            count_classes(read_table(spark, data_dir, "category_map"), "category")
        ),
        lambda: materialize(
            _read_confusion_counts(spark, data_dir), "confusion-counts"
        ),
    )
    matrix_df = metrics.confusion_square(counts_df, classes, RUN_KEYS)
    write_confusion_matrix(
        matrix_df, classes, out_dir or new_scratch_path(spark, "evaluation"), RUN_KEYS
    )
    return matrix_df


def grid_search_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each logged grid search by mean macro-F1 across folds and flag the best one."""
    fold_runs_df = read_table(spark, data_dir, "model_runs").dropna(
        subset=["candidate_no", "fold_no"]
    )
    search_window = Window.partitionBy("model_name", "denoised")
    score_desc = F.round("mean_f1", _RANKING_DECIMALS).desc()
    return (
        metrics.overall_scores(
            _read_confusion_counts(spark, data_dir, fold_runs_df), RUN_KEYS
        )
        .join(fold_runs_df, RUN_KEYS)
        .groupBy("model_name", "denoised", "candidate_no")
        .agg(
            count("*").alias("folds"),
            avg("f1_macro").alias("mean_f1"),
            stddev_pop("f1_macro").alias("std_f1"),
        )
        .withColumn("place", rank().over(search_window.orderBy(score_desc)))
        .withColumn(
            "is_best",
            row_number().over(search_window.orderBy(score_desc, "candidate_no")) == 1,
        )
    )


def ablation_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest test metrics with and without the merchant rules."""
    runs_df = _read_test_runs(spark, data_dir)
    latest_metrics_df = (
        metrics.overall_scores(
            _read_confusion_counts(spark, data_dir, runs_df), RUN_KEYS
        )
        .join(runs_df, RUN_KEYS)
        .groupBy("model_name", "denoised")
        .agg(*(max_by(name, "run_id").alias(name) for name in metrics.PRIMARY_METRICS))
    )
    return metrics.metric_gains(latest_metrics_df, ["model_name"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test runs by composite score within each ``denoised`` setting and report each run's lowest-F1 class."""
    runs_df = _read_test_runs(spark, data_dir)
    weakest_class = F.min(when(col("support") > 0, struct("f1", "category"))).alias(
        "weakest"
    )
    rank_window = Window.partitionBy("denoised").orderBy(
        F.round("composite", _RANKING_DECIMALS).desc(), "run_id"
    )
    return (
        metrics.overall_scores(
            _read_confusion_counts(spark, data_dir, runs_df), RUN_KEYS, weakest_class
        )
        .join(runs_df, RUN_KEYS)
        .select(
            *runs_df.columns,
            "composite",
            row_number().over(rank_window).alias("place"),
            col("weakest.category").alias("weakest_class"),
            col("weakest.f1").alias("weakest_f1"),
        )
    )


def class_scores_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class scores for each test run and source, to show where descriptions are not predictive."""
    counts_df = _read_confusion_counts(
        spark, data_dir, _read_test_runs(spark, data_dir), "source_name"
    )
    return metrics.class_scores(counts_df, [*RUN_KEYS, "source_name"])


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of test runs with McNemar's test on the transactions that both scored.

    Only runs with the same ``denoised`` setting are compared. If a run logged conflicting rows for a
    transaction, that transaction is excluded from the run's comparisons.
    """
    runs_df = _read_test_runs(spark, data_dir).select("run_id", "denoised")
    log_df = read_table(spark, data_dir, "prediction_log").dropna(
        subset=["true_category", "predicted_category"]
    )
    log_entry = struct("source_name", "true_category", "predicted_category")
    # Each transaction has one prediction per run. Aggregate transactions with the same prediction pattern before
    # exploding into pairs, so the pair count scales with distinct patterns rather than with transactions.
    patterns_df = (
        log_df.join(runs_df, RUN_KEYS)
        .groupBy("txn_id", "run_id", "denoised")
        .agg(F.min(log_entry).alias("row"), F.max(log_entry).alias("last_row"))
        .where(col("row") == col("last_row"))
        .groupBy("txn_id", "denoised", "row.true_category")
        .agg(
            sort_array(collect_list(struct("run_id", "row.predicted_category"))).alias(
                "answers"
            )
        )
        .groupBy("true_category", "answers")
        .count()
    )
    a, b = col("a"), col("b")
    pairs_df = patterns_df.withColumn("a", explode("answers")).withColumn(
        "b", explode("answers")
    )
    a_correct, b_correct = (
        prediction.predicted_category == col("true_category") for prediction in (a, b)
    )
    conditions = {
        "shared_rows": lit(True),
        "both_right": a_correct & b_correct,
        "only_a": a_correct & ~b_correct,
        "only_b": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
        "same_prediction": a.predicted_category == b.predicted_category,
    }
    diff = col("only_a") - col("only_b")
    discordant = col("only_a") + col("only_b")
    return (
        pairs_df.where(a.run_id < b.run_id)
        .groupBy(a.run_id.alias("run_a"), b.run_id.alias("run_b"))
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumns(
            {
                "accuracy_gap": diff / col("shared_rows"),
                "chi_square": safe_divide(diff**2, discordant),
            }
        )
        .withColumn("is_significant", col("chi_square") > _CRITICAL_CHI_SQUARE)
    )
