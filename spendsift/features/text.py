"""TF-IDF features for word n-grams in transaction descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    log,
    posexplode,
    row_number,
    size,
    split,
    unwrap_udt,
    when,
)

from spendsift.functions.text import tokenize_batch, to_lowercase, word_ngrams, tokenize
from spendsift.linalg.sparse import SparseRows
from spendsift.schemas import ENTRIES_TYPE
from spendsift.tasks import map_column
from spendsift.workspace import repartition_for_compute

DEFAULT_MAX_TERMS = 5_000

_COUNT_LOOKUP_SIZE = 1_024


@dataclass(frozen=True)
class VocabularySettings:
    """Maximum vocabulary size, minimum document frequency and n-gram range."""

    max_terms: int = DEFAULT_MAX_TERMS
    min_rows: int = 2
    max_words: int = 2
    min_words: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.max_terms, self.min_rows, self.min_words) < 1
            or self.max_words < self.min_words
        ):
            raise ValueError(
                f"Vocabulary settings must be positive, with min_words at most max_words: {self}"
            )


def with_terms(df: DataFrame, settings: VocabularySettings) -> DataFrame:
    """Add a ``terms`` column with the description's n-grams of ``min_words`` to ``max_words`` words."""
    ngram_cols = (
        word_ngrams(col("words"), n)
        for n in range(settings.min_words, settings.max_words + 1)
    )
    tokenized_df = df.withColumn("words", tokenize("description"))
    return tokenized_df.withColumn("terms", concat(*ngram_cols)).drop("words")


def fit_vocabulary(train_df: DataFrame, settings: VocabularySettings) -> DataFrame:
    """Return the most frequent terms in the training data, with their ``slot``, counts and ``idf``.

    Ties at the size limit are broken by code point order. Spark ML's ``CountVectorizer`` breaks them
    nondeterministically, which would produce a different model on every run.
    """
    return select_top_terms(
        count_terms(train_df, settings), train_df.groupBy().count().scalar(), settings
    )


def count_terms(
    train_df: DataFrame, settings: VocabularySettings, *group_cols: str
) -> DataFrame:
    """Compute the document frequency (``doc_count``) and total ``occurrences`` of each ``term`` per group."""
    is_occurrence = col("position") < col("term_count")
    is_distinct = col("position") >= col("distinct_from")
    # If a row has duplicate terms, append its distinct terms so that one explode yields both counts.
    has_duplicates = size("distinct") < size("terms")
    combined_terms = when(has_duplicates, concat("terms", "distinct")).otherwise(
        col("terms")
    )
    return (
        with_terms(
            repartition_for_compute(train_df).select(*group_cols, "description"),
            settings,
        )
        .withColumn("distinct", array_distinct("terms"))
        .withColumns(
            {
                "term_count": size("terms"),
                "distinct_from": when(has_duplicates, size("terms")).otherwise(0),
            }
        )
        .select(
            *group_cols,
            "term_count",
            "distinct_from",
            posexplode(combined_terms).alias("position", "term"),
        )
        .groupBy(*group_cols, "term")
        .agg(
            count_if(is_distinct).alias("doc_count"),
            count_if(is_occurrence).alias("occurrences"),
        )
    )


def select_top_terms(
    counts_df: DataFrame, row_count: Column, settings: VocabularySettings
) -> DataFrame:
    """Like :func:`fit_vocabulary`, but from term counts over ``row_count`` rows. Out-of-range n-grams are ignored."""
    in_ngram_range = size(split("term", " ")).between(
        settings.min_words, settings.max_words
    )
    # Use a single predicate to prevent pushdown, so the length is checked once per term instead of per occurrence.
    eligible_df = counts_df.where(
        when(col("doc_count") >= settings.min_rows, in_ngram_range.cast("int")) > 0
    )
    top_terms_df = eligible_df.orderBy(desc("occurrences"), "term").limit(
        settings.max_terms
    )
    return top_terms_df.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("slot"),
        "doc_count",
        "occurrences",
        (1 + log((1 + row_count) / (1 + col("doc_count")))).alias("idf"),
    )


def with_term_counts(
    df: DataFrame, vocabulary: Sequence[str], settings: VocabularySettings
) -> DataFrame:
    """Add ``terms``, plus the sorted ``slots`` and corresponding ``counts`` of the terms found in ``vocabulary``.

    Slots and counts are also available as the Spark ML vector ``tf``. The lookup does not require a shuffle.
    """
    tf_df = _build_count_vectorizer(df.sparkSession, vocabulary).transform(
        with_terms(repartition_for_compute(df), settings)
    )
    return tf_df.withColumns(
        {"slots": unwrap_udt("tf")["indices"], "counts": unwrap_udt("tf")["values"]}
    )


def _build_count_vectorizer(
    spark: SparkSession, vocabulary: Sequence[str]
) -> CountVectorizerModel:
    # Avoid ``from_vocabulary``: it makes one JVM call per term, which costs about a second per 5,000 terms.
    terms = spark._jvm.java.util.regex.Pattern.compile("\n").split(
        "\n".join(vocabulary)
    )
    vectorizer = CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
    )
    return vectorizer.setInputCol("terms").setOutputCol("tf")


@lru_cache(maxsize=1)
def count_logarithms(spark: SparkSession) -> np.ndarray:
    """Build a log table for counts from 1 in Spark. NumPy can differ in the last bit, which training would amplify."""
    return np.ravel(
        spark.range(1, _COUNT_LOOKUP_SIZE + 1, numPartitions=1)
        .select(log("id"))
        .collect()
    )


@dataclass(frozen=True)
class TermWeights:
    """Fitted TF-IDF model: vocabulary terms in slot order, their IDF values and the settings used to fit them."""

    terms: list[str]
    idf: list[float]
    settings: VocabularySettings

    @classmethod
    def fit(cls, train_df: DataFrame, settings: VocabularySettings) -> TermWeights:
        """Fit the vocabulary on the descriptions in ``train_df``."""
        return cls.of(
            fit_vocabulary(train_df, settings).select("term", "idf").toArrow(), settings
        )

    @classmethod
    def of(cls, vocabulary: pa.Table, settings: VocabularySettings) -> TermWeights:
        """Create an instance from an Arrow table of :func:`fit_vocabulary` output."""
        sorted_vocabulary = vocabulary.sort_by("term")
        return cls(
            sorted_vocabulary["term"].to_pylist(),
            sorted_vocabulary["idf"].to_pylist(),
            settings,
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each description's TF-IDF entries, computed by :meth:`weigh` without a shuffle."""
        log_table = count_logarithms(df.sparkSession)

        def compute_tf_idf(descriptions: pa.Array) -> pa.Array:
            return self.weigh(tokenize_batch(descriptions), log_table).to_arrow()

        entries = map_column(
            df.sparkSession, to_lowercase("description"), compute_tf_idf, ENTRIES_TYPE
        )
        return repartition_for_compute(df).withColumn(output_col, entries)

    def weigh(self, tokens: pa.Array, log_table: np.ndarray) -> SparseRows:
        """Compute L2-normalized ``(1 + ln tf) * idf`` weights for the in-vocabulary terms of each token list."""
        flat_tokens = pc.list_flatten(tokens)
        row_indices = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens))
        vocabulary = pa.array(self.terms, flat_tokens.type)
        space = pa.scalar(" ", flat_tokens.type)
        matched_keys = []
        for n in range(self.settings.min_words, self.settings.max_words + 1):
            count = max(len(flat_tokens) - n + 1, 0)
            ngrams = pc.binary_join_element_wise(
                *(flat_tokens[start : start + count] for start in range(n)), space
            )
            slots = np.asarray(pc.index_in(ngrams, vocabulary).fill_null(-1))
            is_term = (slots >= 0) & (row_indices[:count] == row_indices[n - 1 :])
            matched_keys.append((row_indices[:count] << 32 | slots)[is_term])
        unique_keys, counts = np.unique(
            np.concatenate(matched_keys), return_counts=True
        )
        row_indices = unique_keys >> 32
        slots = unique_keys.astype(np.int32)
        sublinear_tf = 1 + np.where(
            counts <= len(log_table),
            log_table.take(counts - 1, mode="clip"),
            np.log(counts),
        )
        tf_idf = counts * np.array(self.idf)[slots]
        weights = tf_idf / counts * sublinear_tf
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        return SparseRows.of_lengths(
            np.bincount(row_indices, minlength=len(tokens)), slots, weights
        )
