"""Schema standardisation and row validation for the finance and bank feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl, struct, when

from spendsift.functions import cells
from spendsift.functions.text import normalize_text
from spendsift.operators.filtering import where_computed
from spendsift.schemas import BANK, FINANCE, TRANSACTION_COLUMNS
from spendsift.workspace import repartition_for_compute

FALLBACK_CATEGORY = "Other"

_RAW_FIELDS = (
    "user_id",
    "txn_date",
    "description",
    "amount",
    "txn_type",
    "category",
    "account_name",
)


def map_labels(df: DataFrame, category_map: DataFrame) -> DataFrame:
    """Map ``category`` to its class, using 'Other' for unmapped labels and null for blank ones.

    Adds ``raw_label`` (the normalised label) and ``is_listed``. The join has no broadcast hint, so Spark
    broadcasts the taxonomy only after checking its size.
    """
    taxonomy = category_map.select("raw_label", col("category").alias("listed_as"))
    category = when(
        col("raw_label") != "", coalesce("listed_as", lit(FALLBACK_CATEGORY))
    )
    return (
        df.withColumn("raw_label", normalize_text("category"))
        .join(taxonomy, "raw_label", "left")
        .withColumns({"category": category, "is_listed": col("listed_as").isNotNull()})
        .drop("listed_as")
    )


def with_raw_cells(feed: DataFrame) -> DataFrame:
    """Add a ``raw_cells`` struct of the original field values, with nulls for columns missing from the feed."""
    fields = (
        (col(name) if name in feed.columns else lit(None)).cast("string").alias(name)
        for name in _RAW_FIELDS
    )
    return feed.withColumn("raw_cells", struct(*fields))


def _shared_fields() -> dict[str, Column]:
    return {
        "description": normalize_text("description"),
        "amount": cells.absolute_amount(col("amount")),
        "txn_type": cells.normalize_transaction_type(col("txn_type")),
    }


def parse_finance_cells(feed: DataFrame) -> DataFrame:
    """Clean all finance feed fields except the label. This feed has no user or account data."""
    return feed.withColumns(
        {
            **_shared_fields(),
            "txn_date": cells.parse_iso_date(col("txn_date")),
            "user_id": lit(cells.UNKNOWN),
            "account": lit(cells.UNKNOWN),
            "source_name": lit(FINANCE),
        }
    )


def parse_bank_cells(feed: DataFrame) -> DataFrame:
    """Clean all bank feed fields except the label."""
    return feed.withColumns(
        {
            **_shared_fields(),
            "txn_date": cells.parse_us_date(col("txn_date")),
            "user_id": cells.format_user_id(col("user_id")),
            "account": cells.account_name(col("account_name")),
            "source_name": lit(BANK),
        }
    )


def standardize_feed(
    feed: DataFrame, source: str, category_map: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert a raw feed to the canonical schema without dropping rows, passing through the ``keep`` columns."""
    parse_fields = {FINANCE: parse_finance_cells, BANK: parse_bank_cells}[source]
    parsed_df = parse_fields(map_labels(repartition_for_compute(feed), category_map))
    return parsed_df.select("row_no", *TRANSACTION_COLUMNS, "source_name", *keep)


def validation_error_flags(labelled: bool = True) -> dict[str, Column]:
    """Return a non-null boolean flag for each validation error that a standardised row can have."""
    flags = {
        "bad_date": col("txn_date").isNull(),
        "bad_description": coalesce("description", lit("")) == "",
        "bad_category": col("category").isNull(),
        "bad_amount": nanvl(coalesce("amount", lit(0.0)), lit(0.0)) <= 0,
        "bad_type": col("txn_type").isNull(),
    }
    return {
        name: flag for name, flag in flags.items() if labelled or name != "bad_category"
    }


def is_valid(labelled: bool = True) -> Column:
    """Return whether a standardised row has none of the :func:`validation_error_flags` set."""
    return ~reduce(or_, validation_error_flags(labelled).values())


def drop_invalid(df: DataFrame) -> DataFrame:
    """Keep the rows that have a date, a description, a class, a type and a positive amount."""
    return where_computed(df, is_valid())
