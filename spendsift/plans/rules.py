"""Reports for maintaining the merchant rules: coverage, label changes and conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    desc,
    get,
    posexplode_outer,
    row_number,
    struct,
    transform,
    when,
)

from spendsift.functions.text import normalize_text
from spendsift.operators.cleaning import map_labels
from spendsift.operators.filtering import where_computed
from spendsift.operators.profiling import count_rows
from spendsift.operators.ranking import most_frequent
from spendsift.operators.rules import relabel_counts, with_relabel_rates
from spendsift.plans.cleaning import clean_bank_feed, read_rulebook
from spendsift.schemas import BANK
from spendsift.sources.reports import write_csv
from spendsift.sources.tables import read_table
from spendsift.workspace import (
    cached,
    new_scratch_path,
    materialize,
    materialize_summary,
)


def _read_stored_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger").where(col("source_name") == BANK)


def _count_by_description_and_label(df: DataFrame) -> DataFrame:
    """Aggregate to a ``row_count`` per description, label and source, so rules are matched once per group."""
    return count_rows(df, "description", "category", "source_name")


def denoise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule coverage and label change metrics for the raw bank feed."""
    relabelled_df = read_rulebook(spark, data_dir).relabel(
        _count_by_description_and_label(clean_bank_feed(spark, data_dir))
    )
    return with_relabel_rates(relabelled_df.agg(*relabel_counts(col("row_count"))))


def rule_coverage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each ledger description with its rule-assigned class and row count.

    Writes ``rule_coverage`` as CSV, sorted by descending row count.
    """
    ledger_df = read_table(spark, data_dir, "ledger").where(
        col("description").isNotNull()
    )
    with_rule_df = read_rulebook(spark, data_dir).with_winner(
        count_rows(ledger_df, "description")
    )
    report_df = materialize(
        with_rule_df.select(
            "description", col("rule.category").alias("rule_category"), "row_count"
        ),
        "coverage",
    )
    path = f"{out_dir or new_scratch_path(spark, 'rules')}/rule_coverage"
    write_csv(report_df, path, [desc("row_count"), "description"])
    return report_df


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches, first matches and relabels on stored bank rows, to find unused or shadowed rules."""
    counts_df = _count_by_description_and_label(_read_stored_bank_rows(spark, data_dir))
    is_first_match = col("place") == 0
    row_count = col("row_count")
    usage_df = (
        read_rulebook(spark, data_dir)
        .with_matches(counts_df)
        .select("category", row_count, posexplode_outer("rules").alias("place", "rule"))
        .groupBy("rule.rule_no")
        .agg(
            F.sum(row_count).alias("matches"),
            F.sum(when(is_first_match, row_count)).alias("wins"),
            F.sum(
                when(
                    is_first_match & (col("category") != col("rule.category")),
                    row_count,
                )
            ).alias("changes"),
        )
    )
    rules_df = read_table(spark, data_dir, "merchant_rules").select(
        "rule_no", "match_text"
    )
    return rules_df.join(usage_df, "rule_no", "left").fillna(
        0, ["matches", "wins", "changes"]
    )


def rule_priority_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored bank descriptions whose class would differ if rules were applied by priority instead of in order."""

    def build_priority_key(rule: Column) -> Column:
        return struct(
            *(rule[field].alias(field) for field in ("priority", "rule_no", "category"))
        )

    descriptions_df = count_rows(_read_stored_bank_rows(spark, data_dir), "description")
    return (
        read_rulebook(spark, data_dir)
        .with_matches(descriptions_df)
        .withColumns(
            {
                "first": get("rules", 0),
                "strongest": array_min(transform("rules", build_priority_key)),
            }
        )
        .transform(where_computed, col("first.category") != col("strongest.category"))
        .select(
            "description",
            col("first.rule_no").alias("order_rule_no"),
            col("first.category").alias("order_category"),
            col("strongest.rule_no").alias("priority_rule_no"),
            col("strongest.category").alias("priority_category"),
            "row_count",
        )
    )


def label_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw labels and classes for each description in the raw bank feed."""
    feed_df = read_table(spark, data_dir, "bank_feed").select(
        normalize_text("description").alias("description"), "category"
    )
    labelled_df = map_labels(feed_df, read_table(spark, data_dir, "category_map"))
    valid_df = where_computed(
        labelled_df, (col("description") != "") & col("category").isNotNull()
    )
    # Pre-aggregation leaves one row per description and label, so both groupings can share one more shuffle.
    return (
        count_rows(valid_df, "description", "category", "raw_label")
        .repartition("description")
        .groupBy("description", "category")
        .agg(F.sum("row_count").alias("class_rows"), F.count("*").alias("raw_labels"))
        .groupBy("description")
        .agg(
            F.sum("class_rows").alias("row_count"),
            F.sum("raw_labels").alias("raw_labels"),
            F.count("*").alias("classes"),
            most_frequent("category", "class_rows").alias("top_category"),
            (F.max("class_rows") / F.sum("class_rows")).alias("top_share"),
        )
    )


def label_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class transition matrix that applying the rules to the stored bank rows would produce."""
    class_total = F.sum("row_count").over(Window.partitionBy("old_category"))
    matched_count = when(col("rule_no").isNull(), 0).otherwise(col("row_count"))
    return (
        read_rulebook(spark, data_dir)
        .relabel(
            _count_by_description_and_label(_read_stored_bank_rows(spark, data_dir))
        )
        .groupBy("old_category", col("category").alias("new_category"))
        .agg(
            F.sum("row_count").alias("row_count"), F.sum(matched_count).alias("by_rule")
        )
        .withColumn("share_of_old", col("row_count") / class_total)
    )


def uncovered_descriptions(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Rank the most frequent stored bank descriptions that match no rule, as candidates for new rules."""
    bank_df = _read_stored_bank_rows(spark, data_dir).where(col("description") != "")
    unmatched_df = read_rulebook(spark, data_dir).unmatched(
        count_rows(bank_df, "description", "category")
        .groupBy("description")
        .agg(
            F.sum("row_count").alias("row_count"),
            most_frequent("category", "row_count").alias("top_category"),
        )
    )
    sort_keys = [desc("row_count"), "description"]
    with cached(unmatched_df):
        [total_unmatched] = unmatched_df.agg(F.sum("row_count")).first()
        top_df = materialize_summary(unmatched_df.orderBy(*sort_keys).limit(count))
    rank_window = Window.orderBy(*sort_keys)
    share = F.sum("row_count").over(rank_window) / total_unmatched
    return top_df.select(
        row_number().over(rank_window).alias("place"),
        "*",
        share.alias("cumulative_share"),
    )
