"""Default label taxonomy and merchant rules for data directories that do not provide their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.schemas import TABLE_SCHEMAS
from spendsift.workspace import local_frame

# Maps each of the twelve classes to its normalized source feed labels.
STARTER_TAXONOMY = {
    "Food & Dining": (
        "food & drink",
        "food & dining",
        "groceries",
        "restaurants",
        "coffee shops",
        "alcohol & bars",
        "fast food",
    ),
    "Shopping": ("shopping", "electronics & software"),
    "Utilities": ("utilities", "internet", "mobile phone", "television"),
    "Housing": ("rent", "mortgage & rent", "home improvement"),
    "Transportation": ("gas & fuel", "auto insurance"),
    "Entertainment": ("entertainment", "movies & dvds", "music"),
    "Health & Personal": ("health & fitness", "haircut"),
    "Travel": ("travel",),
    "Income": ("salary", "paycheck"),
    "Investment": ("investment",),
    "Transfers": ("credit card payment",),
    "Other": ("other",),
}

# Rules for common merchants as (match text, class, priority hint). If several match, the first takes precedence.
STARTER_RULES = (
    ("amazon video", "Entertainment", 10),
    ("netflix", "Entertainment", 20),
    ("spotify", "Entertainment", 20),
    ("movie theater", "Entertainment", 20),
    ("biweekly paycheck", "Income", 20),
    ("paycheck", "Income", 30),
    ("credit card payment", "Transfers", 20),
    ("mortgage payment", "Housing", 20),
    ("mike s construction co", "Housing", 20),
    ("hardware store", "Housing", 30),
    ("internet service provider", "Utilities", 20),
    ("phone company", "Utilities", 20),
    ("power company", "Utilities", 20),
    ("city water charges", "Utilities", 20),
    ("gas company", "Utilities", 20),
    ("state farm", "Transportation", 30),
    ("gas station", "Transportation", 40),
    ("quiktrip", "Transportation", 40),
    ("circle k", "Transportation", 40),
    ("sheetz", "Transportation", 40),
    ("go mart", "Transportation", 40),
    ("chevron", "Transportation", 40),
    ("conoco", "Transportation", 40),
    ("exxon", "Transportation", 40),
    ("valero", "Transportation", 40),
    ("shell", "Transportation", 40),
    ("bp", "Transportation", 40),
    ("grocery store", "Food & Dining", 30),
    ("blue sky market", "Food & Dining", 30),
    ("starbucks", "Food & Dining", 30),
    ("liquor store", "Food & Dining", 30),
    ("brewing company", "Food & Dining", 30),
    ("american tavern", "Food & Dining", 30),
    ("irish pub", "Food & Dining", 30),
    ("food truck", "Food & Dining", 30),
    ("bakery place", "Food & Dining", 30),
    ("new york deli", "Food & Dining", 30),
    ("tiny deli", "Food & Dining", 30),
    ("roadside diner", "Food & Dining", 30),
    ("hawaiian grill", "Food & Dining", 30),
    ("steakhouse", "Food & Dining", 30),
    ("pizza place", "Food & Dining", 30),
    ("chick fil a", "Food & Dining", 30),
    ("bojangles", "Food & Dining", 30),
    ("wendy s", "Food & Dining", 30),
    ("chili s", "Food & Dining", 30),
    ("restaurant", "Food & Dining", 50),
    ("barbershop", "Health & Personal", 30),
    ("best buy", "Shopping", 40),
    ("target", "Shopping", 40),
    ("amazon", "Shopping", 60),
)


def starter_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the ``category_map`` and ``merchant_rules`` lookup tables from the defaults above."""
    rows_by_table = {
        "category_map": [
            (label, category)
            for category, labels in STARTER_TAXONOMY.items()
            for label in labels
        ],
        "merchant_rules": [
            (rule_no, *rule) for rule_no, rule in enumerate(STARTER_RULES, 1)
        ],
    }
    return {
        name: local_frame(spark, rows, TABLE_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
