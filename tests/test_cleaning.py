"""Test field- and row-level cleaning against explicit expected values."""

import re
from datetime import date
from math import nan

from hypothesis import given, settings
from hypothesis import strategies as st

from spendsift.functions.text import normalize_text
from spendsift.lookups import starter_lookups
from spendsift.operators.cleaning import drop_invalid, standardize_feed
from spendsift.plans.cleaning import quarantine_invalid_rows
from spendsift.schemas import BANK, FEED_TABLES, FINANCE, TABLE_SCHEMAS
from spendsift.workspace import local_frame
from tests.odd_rows import bank_row, finance_row
from tests.support import read_rows


def make_feed_df(spark, source, rows):
    return local_frame(spark, rows, TABLE_SCHEMAS[FEED_TABLES[source]])


def standardize_rows(spark, source, rows):
    return standardize_feed(
        make_feed_df(spark, source, rows),
        source,
        starter_lookups(spark)["category_map"],
    ).orderBy("row_no")


def normalize_texts(spark, texts):
    df = local_frame(spark, [(text,) for text in texts], "text string")
    return [text for (text,) in df.select(normalize_text("text")).collect()]


def test_normalize_text_keeps_letters_digits_and_ampersands(spark):
    texts = [None, "  Hello,   World! ", "Food & Drink", "Café", "İz", "!!!"]
    assert normalize_texts(spark, texts) == [
        "",
        "hello world",
        "food & drink",
        "caf",
        "i z",
        "",
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(), min_size=30))
def test_normalize_text_matches_python_on_arbitrary_text(spark, texts):
    assert normalize_texts(spark, texts) == [
        re.sub("[^a-z0-9&]+", " ", text.lower()).strip() for text in texts
    ]


def test_finance_rows_map_to_canonical_schema(spark):
    rows = [
        finance_row(1, "Flat Rent!", "Rent", amount=-42.5),
        finance_row(2, "Pay", "Salary", txn_type="Income"),
    ]
    assert standardize_rows(spark, FINANCE, rows).collect() == [
        (
            1,
            date(2021, 3, 4),
            "flat rent",
            "Housing",
            42.5,
            "expense",
            "unknown",
            "unknown",
            FINANCE,
        ),
        (
            2,
            date(2021, 3, 4),
            "pay",
            "Income",
            10.0,
            "income",
            "unknown",
            "unknown",
            FINANCE,
        ),
    ]


def test_bank_rows_map_to_canonical_schema(spark):
    rows = [
        bank_row(1, category="Coffee Shops", txn_date="1/2/2018", user_id=17.0),
        bank_row(
            2,
            category="No Such Label",
            txn_type="credit",
            user_id=nan,
            account_name=" ",
        ),
        bank_row(
            3,
            category="",
            txn_type="refund",
            user_id=1.5,
            txn_date="2018-01-02",
            amount=nan,
        ),
    ]
    assert standardize_rows(spark, BANK, rows).collect() == [
        (
            1,
            date(2018, 1, 2),
            "corner shop",
            "Food & Dining",
            10.0,
            "expense",
            "u17",
            "checking",
            BANK,
        ),
        (
            2,
            date(2021, 3, 4),
            "corner shop",
            "Other",
            10.0,
            "income",
            "unknown",
            "unknown",
            BANK,
        ),
        (3, None, "corner shop", None, None, None, "unknown", "checking", BANK),
    ]


def test_drops_rows_with_any_invalid_required_field(spark):
    overrides = [
        {"txn_date": "soon"},
        {"description": "?"},
        {"category": None},
        {"amount": 0.0},
        {"txn_type": "gift"},
    ]
    rows = [
        bank_row(0),
        *(bank_row(row_no, **override) for row_no, override in enumerate(overrides, 1)),
    ]
    assert [
        row.row_no
        for row in drop_invalid(standardize_rows(spark, BANK, rows)).collect()
    ] == [0]


def test_quarantine_routes_each_row_to_exactly_one_output(spark, data_dir, out_dir):
    quarantine_invalid_rows(spark, data_dir, out_dir)
    output_rows = read_rows(out_dir, "screened_rows")
    raw = {
        (source, row["row_no"]): row
        for source, name in FEED_TABLES.items()
        for row in read_rows(data_dir, name)
    }
    assert sorted((row["source_name"], row["row_no"]) for row in output_rows) == sorted(
        raw
    )
    for row in output_rows:
        if row["outcome"] == "rejected":
            assert (
                row["raw_cells"]["description"]
                == raw[row["source_name"], row["row_no"]]["description"]
            )
