"""Ordered preprocessing stages that convert raw documents to token ids for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
data directory. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from spendsift.llm.bpe import BpeTokenizer
from spendsift.llm.decontamination import drop_contaminated, find_contamination
from spendsift.llm.language_id import LanguageIdentifier
from spendsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendsift.llm.secret_scan import redact_secrets
from spendsift.llm.tables import read_corpus_table
from spendsift.workspace import materialize, scratch_tables, repartition_for_compute

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are still scored;
    if ``lang`` is null for every document, there are no known languages and all rows are dropped.
    """
    return docs.where(
        LanguageIdentifier.fit(docs).predict(spark, "text").score >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share an id or 80% of their five-word shingles, keeping the first.

    Documents with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    masked = redact_secrets(spark, "text")
    return docs.withColumns(
        {
            "text": coalesce(masked, "text"),
            "n_chars": coalesce(length(masked), "n_chars"),
        }
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether the round trip is lossless. Null text yields no tokens."""
    return docs.withColumn("trip", BpeTokenizer(spark).round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing data between them through shared Parquet tables."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, repartition_for_compute(docs), sf_dir))
        return materialize(
            last_stage(spark, repartition_for_compute(docs), sf_dir), "corpus-tokens"
        )
