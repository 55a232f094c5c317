"""Synthetic documents and shared helpers for the corpus tests."""

import hashlib
import random
import re

from spendsift.workspace import local_frame
from tests.support import collect_rows

# Syllables used to generate text in three synthetic languages.
SYLLABLES = {
    "north": ["th", "ing", "er", "wh", "an", "st", "ou", "ed", "ly", "ble"],
    "south": ["ción", "que", "ñ", "ado", "ll", "os", "í", "ar", "mente", "ez"],
    "east": ["sch", "ung", "ü", "keit", "ß", "ei", "pf", "ver", "ö", "tz"],
}

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "12345 !!!",
    "İSTANBUL Straße ǅ K\u00a0no\u2003break\x1c\x00 nul",
    "😀 emoji 👩\u200d👩\u200d👧 中文文本 \ufeff",
    "x" * 70_000,
    "again and " * 30_000,
]

# Column names the operators use internally, added to inputs to verify that name collisions are harmless.
CLASHING_COLUMNS = "score label rank count size node batch bytes digest kept rows n_words spans piece shard".split()


def generate_text(seed, words=80, language="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark, texts):
    """Build a multi-partition DataFrame from texts or (doc_id, text) pairs and add the clashing columns."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        local_frame(spark, rows, "doc_id long, text string").coalesce(3)
    )


def column_values(spark, texts, column):
    """Evaluate a column expression on each text and return the values ordered by doc_id."""
    rows = collect_rows(
        make_documents_df(spark, texts).select("doc_id", column.alias("value"))
    )
    return [row["value"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def rows_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_rows(df)}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()
