"""Classification metrics for any number of models at once.

Predictions are aggregated once into counts per true and predicted class. All metrics are derived
from that small table. ``keys`` lists the columns that identify a model or run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from spendsift.functions.numbers import safe_divide

# Weight of each metric in the composite score used to rank models.
COMPOSITE_WEIGHTS = {
    "f1_macro": 0.4,
    "precision_macro": 0.25,
    "recall_macro": 0.25,
    "accuracy": 0.1,
}

CLASS_METRICS = ("precision", "recall", "f1")
PRIMARY_METRICS = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "f1_weighted",
    "composite",
)
OVERALL_METRICS = (
    "accuracy",
    *(
        f"{metric}_{average}"
        for average in ("macro", "weighted")
        for metric in CLASS_METRICS
    ),
    "composite",
)

_CLASS_PAIR = ["true_category", "predicted_category"]


def clean_prediction_log(log_df: DataFrame) -> DataFrame:
    """Drop log rows missing the true or predicted class, and deduplicate rows from retried writes."""
    return log_df.dropna(subset=_CLASS_PAIR).distinct()


def logged_confusion_counts(log_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` for each observed (``true_category``, ``predicted_category``) pair."""
    return log_df.groupBy(*keys, *_CLASS_PAIR).agg(count("*").alias("row_count"))


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts for transactions with a true ``category`` and a ``predicted`` column."""
    return logged_confusion_counts(
        predictions.select(*keys, "category", "predicted").toDF(*keys, *_CLASS_PAIR),
        keys,
    )


def class_scores(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute support, true positives (``hits``), precision, recall and F1 for each true or predicted class."""
    actual = col("true_category")
    predicted = col("predicted_category")
    is_actual = col("side") == 0

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    support = count_where(is_actual)
    predicted_count = count_where(~is_actual)
    true_positives = count_where(is_actual & (actual == predicted))
    return (
        counts.select(
            "*", posexplode(array(actual, predicted)).alias("side", "category")
        )
        .groupBy(*keys, "category")
        .agg(
            support.alias("support"),
            true_positives.alias("hits"),
            safe_divide(true_positives, predicted_count).alias("precision"),
            safe_divide(true_positives, support).alias("recall"),
            safe_divide(2 * true_positives, predicted_count + support).alias("f1"),
        )
    )


def overall_scores(
    counts: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute accuracy, macro and weighted averages and the composite score, with one row per model.

    ``extra_aggs`` are additional aggregate expressions over the model's :func:`class_scores`.
    """
    row_count = F.sum("support")
    scores = (
        class_scores(counts, keys)
        .groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            safe_divide(F.sum("hits"), row_count).alias("accuracy"),
            *(avg(metric).alias(f"{metric}_macro") for metric in CLASS_METRICS),
            *(
                safe_divide(F.sum(col(metric) * col("support")), row_count).alias(
                    f"{metric}_weighted"
                )
                for metric in CLASS_METRICS
            ),
            *extra_aggs,
        )
    )
    composite = sum(
        weight * col(metric) for metric, weight in COMPOSITE_WEIGHTS.items()
    )
    return scores.withColumn("composite", composite)


def scores_with_classes(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return :func:`overall_scores` with the per-class scores nested in ``classes``."""
    classes = sort_array(collect_list(struct("category", *CLASS_METRICS, "support")))
    return overall_scores(counts, keys, classes.alias("classes"))


def report_lines(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the classification report: one line per class, then 'accuracy', 'macro avg' and 'weighted avg'."""

    def build_line(is_summary: bool, name: Column, values: Sequence[Column]) -> Column:
        fields = zip(values, (*CLASS_METRICS, "support"))
        return struct(
            lit(is_summary).alias("is_summary"),
            name.alias("line"),
            *(value.cast("double").alias(field_name) for value, field_name in fields),
        )

    def build_class_line(scores: Column) -> Column:
        return build_line(
            False,
            scores["category"],
            [scores[name] for name in (*CLASS_METRICS, "support")],
        )

    def build_average_line(average: str) -> Column:
        averages = [col(f"{metric}_{average}") for metric in CLASS_METRICS]
        return build_line(True, lit(f"{average} avg"), [*averages, col("row_count")])

    accuracy_line = build_line(True, lit("accuracy"), [col("accuracy")] * 4)
    summary = array(
        accuracy_line, build_average_line("macro"), build_average_line("weighted")
    )
    lines = concat(transform("classes", build_class_line), summary)
    return scores_with_classes(counts, keys).select(*keys, inline(lines))


def confusion_square(
    counts: DataFrame, classes: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the zero-filled confusion matrix with one row per ordered pair of ``classes``, excluding other labels."""
    class_array = lit(list(classes)).cast("array<string>")
    class_pairs = (
        counts.groupBy(*keys)
        .count()
        .select(*keys, explode(class_array).alias("true_category"))
        .withColumn("predicted_category", explode(class_array))
    )
    return class_pairs.join(counts, [*keys, *_CLASS_PAIR], "left").fillna(
        0, "row_count"
    )


def metric_gains(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare each primary metric with and without the rules, as indicated by the ``denoised`` column.

    Models missing either variant are excluded.
    """
    value = col("value")
    denoised = col("denoised")
    return (
        scores.unpivot([*keys, "denoised"], list(PRIMARY_METRICS), "metric", "value")
        .groupBy(*keys, "metric")
        .agg(
            F.max(when(~denoised, value)).alias("without_rules"),
            F.max(when(denoised, value)).alias("with_rules"),
        )
        .withColumn("delta", col("with_rules") - col("without_rules"))
        .where(col("delta").isNotNull())
    )
