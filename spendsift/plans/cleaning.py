"""Jobs that clean the raw feeds and report on the effects of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, when

from spendsift.functions.cells import validate_user_id
from spendsift.functions.text import normalize_text
from spendsift.operators.cleaning import (
    validation_error_flags,
    is_valid,
    map_labels,
    standardize_feed,
    with_raw_cells,
)
from spendsift.operators.merging import count_outcomes, unite_feeds
from spendsift.operators.profiling import count_rows
from spendsift.operators.rules import Rulebook
from spendsift.schemas import BANK, FEED_TABLES, FINANCE
from spendsift.sources.tables import read_table, write_table
from spendsift.workspace import new_scratch_path


def read_rulebook(spark: SparkSession, data_dir: str) -> Rulebook:
    """Load the merchant rules from ``data_dir``."""
    return Rulebook(read_table(spark, data_dir, "merchant_rules"))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw feeds from ``data_dir``, keyed by source name."""
    return {
        source: read_table(spark, data_dir, table_name)
        for source, table_name in FEED_TABLES.items()
    }


def _read_raw_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    finance_df, bank_df = (
        df.select(lit(source).alias("source_name"), column)
        for source, df in read_feeds(spark, data_dir).items()
    )
    return finance_df.unionByName(bank_df)


def clean_finance_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the finance feed to the canonical schema. Unparseable values become null; no rows are dropped."""
    feed_df = read_table(spark, data_dir, "finance_feed")
    return standardize_feed(
        feed_df, FINANCE, read_table(spark, data_dir, "category_map")
    )


def clean_bank_feed(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert the bank feed to the canonical schema without applying merchant rules. No rows are dropped.

    A fractional user id becomes 'unknown', or raises an error if ``strict`` is set.
    """
    feed_df = read_table(spark, data_dir, "bank_feed")
    if strict:
        feed_df = feed_df.withColumn(
            "user_id",
            validate_user_id(col("user_id"), format_string("row %d", "row_no")),
        )
    return standardize_feed(feed_df, BANK, read_table(spark, data_dir, "category_map"))


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct raw spellings for each normalised description in the feeds."""
    spelling_counts_df = count_rows(
        _read_raw_column(spark, data_dir, "description"), "description"
    )
    return (
        spelling_counts_df.withColumnRenamed("description", "spelling")
        .groupBy(normalize_text("spelling").alias("description"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("spelling").alias("spellings"),
            F.min("spelling").alias("first_spelling"),
        )
    )


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's labels and report their taxonomy mapping status: mapped, unlisted or blank."""
    label_counts_df = count_rows(
        _read_raw_column(spark, data_dir, "category"), "source_name", "category"
    )
    outcome = (
        when(col("raw_label") == "", "blank")
        .when(col("is_listed"), "mapped")
        .otherwise("unlisted")
    )
    return (
        map_labels(label_counts_df, read_table(spark, data_dir, "category_map"))
        .groupBy("source_name", "raw_label", outcome.alias("outcome"), "category")
        .agg(F.sum("row_count").alias("row_count"))
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the feed rows that fail validation, with a flag for every failed check.

    Writes ``screened_rows``, partitioned into ``outcome=valid`` and ``outcome=rejected``; rejected rows
    retain their raw values. A single write produces both partitions, so every row is in exactly one.
    """
    feeds = {
        source: with_raw_cells(df) for source, df in read_feeds(spark, data_dir).items()
    }
    taxonomy_df = read_table(spark, data_dir, "category_map")
    validated_df = unite_feeds(
        feeds, taxonomy_df, read_rulebook(spark, data_dir), keep=["raw_cells"]
    ).withColumns(
        {
            **validation_error_flags(),
            "raw_cells": when(~is_valid(), col("raw_cells")),
            "outcome": when(is_valid(), "valid").otherwise("rejected"),
        }
    )
    written_df = write_table(
        validated_df,
        out_dir or new_scratch_path(spark, "quarantine"),
        "screened_rows",
        ["outcome"],
    )
    return written_df.where(col("outcome") == "rejected").select(
        "source_name", "row_no", *validation_error_flags()
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows by outcome: dropped as invalid, dropped as a duplicate, or kept."""
    taxonomy_df = read_table(spark, data_dir, "category_map")
    return count_outcomes(
        unite_feeds(
            read_feeds(spark, data_dir), taxonomy_df, read_rulebook(spark, data_dir)
        )
    )
