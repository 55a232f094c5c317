"""Parse raw cells into dates, numbers, transaction types and user ids. Unparseable cells never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    format_string,
    isnan,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    rint,
    substring_index,
    try_element_at,
    when,
)

from spendsift.functions.text import normalize_text

UNKNOWN = "unknown"

# Strings that spreadsheets and scripts use to represent missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps source-specific transaction types to the canonical values used in the cleaned tables.
TRANSACTION_TYPES = {
    "expense": "expense",
    "income": "income",
    "debit": "expense",
    "credit": "income",
}

_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_YEAR = "(?!0000)[0-9]{4}"


def null_if_missing(cell: Column) -> Column:
    """Replace ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces.

    A plain cast would also accept "inf", "0x1p3" and "12d".
    """
    return when(cell.rlike(_DECIMAL), cell.try_cast("double"))


def parse_iso_date(cell: Column) -> Column:
    """Parse the entire cell as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(
        cell.rlike(rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"), cell.try_cast("date")
    )


def parse_us_date(cell: Column) -> Column:
    """Parse the entire cell as an ``M/d/yyyy`` date, returning null if invalid.

    The date parts are reordered and cast, so the result is independent of the time zone and parser policy.
    """
    month_day = replace(substring_index(cell, "/", 2), lit("/"), lit("-"))
    year_month_day = concat_ws("-", substring_index(cell, "/", -1), month_day)
    return when(
        cell.rlike(rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}\z"),
        year_month_day.try_cast("date"),
    )


def absolute_amount(amount: Column) -> Column:
    """Return the absolute amount. NaN becomes null, since Spark would sort it above every number."""
    return when(~isnan(amount), F.abs(amount))


def normalize_transaction_type(cell: Column) -> Column:
    """Map a raw transaction type to 'expense' or 'income', or to null if unrecognized."""
    type_map = create_map(
        *(lit(value) for pair in TRANSACTION_TYPES.items() for value in pair)
    )
    # Fast path: most values match after lowercasing and skip the regex normalization.
    return coalesce(
        *(try_element_at(type_map, key) for key in (lower(cell), normalize_text(cell)))
    )


def to_exact_long(number: Column) -> Column:
    """Cast a double to a 64-bit integer, returning null if it is fractional or out of range."""
    return when(
        (number == rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )


def is_invalid_user_id(user_id: Column) -> Column:
    """Check whether a user id is present but not a 64-bit integer. Null and NaN count as missing, not invalid."""
    return user_id.isNotNull() & ~isnan(user_id) & to_exact_long(user_id).isNull()


def validate_user_id(user_id: Column, location: Column) -> Column:
    """Return ``user_id`` unchanged, or fail the job with ``location`` in the error message if it is invalid."""
    error_message = format_string(
        "User id %s is not a whole number (%s)", user_id, location
    )
    return when(is_invalid_user_id(user_id), raise_error(error_message)).otherwise(
        user_id
    )


def is_bad_amount(cell: Column) -> Column:
    """Check whether a cell is present but cannot be parsed as a decimal number."""
    return parse_decimal(cell).isNull() & null_if_missing(cell).isNotNull()


def format_user_id(user_id: Column) -> Column:
    """Format a numeric user id, e.g. 17.0 as 'u17'. Return 'unknown' if it is not a 64-bit integer."""
    return coalesce(
        concat(lit("u"), to_exact_long(user_id).cast("string")), lit(UNKNOWN)
    )


def account_name(cell: Column) -> Column:
    """Normalize an account name, defaulting to 'unknown' if the result is empty."""
    return regexp_replace(normalize_text(cell), r"\A\z", UNKNOWN)
