"""Feature engineering jobs, and reports for inspecting each step.

All transformers are fitted on ``train_set`` only, to prevent data leakage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    size,
    when,
    zip_with,
)

from spendsift.features.indicators import (
    unpivot_categorical_fields,
    fit_category_levels,
)
from spendsift.features.labels import LabelCodes
from spendsift.features.preprocessor import Preprocessor
from spendsift.features.scaling import Scaler
from spendsift.features.smote import SmotePlan, synthesize, with_synthetic
from spendsift.features.text import (
    DEFAULT_MAX_TERMS,
    TermWeights,
    VocabularySettings,
    fit_vocabulary,
    with_term_counts,
)
from spendsift.functions.calendar import calendar_columns
from spendsift.functions.cells import parse_us_date
from spendsift.functions.numbers import safe_divide
from spendsift.neighbors.approximate import WINDOW_ROWS
from spendsift.neighbors.classmates import DEFAULT_NEIGHBORS
from spendsift.operators.classes import count_classes
from spendsift.plans.splitting import read_splits, union_splits
from spendsift.schemas import DEFAULT_SEED
from spendsift.sources.reports import write_report
from spendsift.sources.tables import read_table, write_table
from spendsift.workspace import (
    run_concurrently,
    new_scratch_path,
    local_frame,
    materialize,
    releasing,
)

logger = logging.getLogger(__name__)

LARGE_VOCABULARY = 10_000


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_terms: int = DEFAULT_MAX_TERMS,
    oversample: bool = True,
    neighbors: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    min_rows: int = VocabularySettings.min_rows,
    min_words: int = VocabularySettings.min_words,
    max_words: int = VocabularySettings.max_words,
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Fit the preprocessor on the training split and return both splits' named features in long format.

    Terms are n-grams of ``min_words`` to ``max_words`` words that occur in at least ``min_rows`` training rows.
    Writes the ``preprocessor`` and the labelled matrices ``train_features`` and ``test_features``.
    With ``oversample``, the stored training matrix also includes SMOTE rows that balance its classes.
    """
    out_dir = out_dir or new_scratch_path(spark, "features")
    train_df, test_df = read_splits(spark, data_dir)
    preprocessor = Preprocessor.fit(
        train_df, VocabularySettings(max_terms, min_rows, max_words, min_words)
    )

    def write_training_matrix() -> DataFrame:
        vectors_df = preprocessor.labelled_vectors(train_df)
        if not oversample:
            return write_table(vectors_df, out_dir, "train_features")
        smote_plan = SmotePlan.for_classes(preprocessor.labels.code_sizes, neighbors)
        with releasing(spark):
            vectors_df = materialize(vectors_df, "training-vectors")
            balanced_df = with_synthetic(
                vectors_df, synthesize(vectors_df, smote_plan, seed, window)
            )
            stored_df = write_table(balanced_df, out_dir, "train_features")
        return stored_df.where(col("row_id").isNotNull()).select(*vectors_df.columns)

    train_vectors_df, test_vectors_df, _ = run_concurrently(
        spark,
        write_training_matrix,
        lambda: write_table(
            preprocessor.labelled_vectors(test_df), out_dir, "test_features"
        ),
        lambda: preprocessor.save(f"{out_dir}/preprocessor"),
    )
    return (
        union_splits(train_vectors_df, test_vectors_df)
        .select("split", "row_id", "class_code", inline("entries"))
        .join(preprocessor.feature_names(), "slot")
        .select("split", "row_id", "feature", "weight", "class_code")
        .toDF("split", "txn_id", "feature", "value", "label")
    )


def transform_new_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preprocessor_dir: str | None = None,
) -> DataFrame:
    """Vectorize the ledger with a saved preprocessor and return the values by feature index in long format.

    If ``preprocessor_dir`` is not given, a preprocessor is first fitted on the training split and saved as
    ``preprocessor``. Writes ``ledger_features``, one sparse vector per transaction.
    """
    out_dir = out_dir or new_scratch_path(spark, "features")
    if preprocessor_dir is None:
        preprocessor_dir = f"{out_dir}/preprocessor"
        Preprocessor.fit(read_table(spark, data_dir, "train_set")).save(
            preprocessor_dir
        )
    preprocessor = Preprocessor.load(spark, preprocessor_dir)

    vectors_df = preprocessor.transform(read_table(spark, data_dir, "ledger")).select(
        "txn_id", "entries"
    )
    return write_table(vectors_df, out_dir, "ledger_features").select(
        "txn_id", inline("entries").alias("slot", "value")
    )


def feature_names(
    spark: SparkSession, data_dir: str, max_terms: int = DEFAULT_MAX_TERMS
) -> DataFrame:
    """Return the feature names in index order: text terms, one-hot indicators, then numeric features."""
    return Preprocessor.fit(
        read_table(spark, data_dir, "train_set"), VocabularySettings(max_terms)
    ).feature_names()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive day of week, day of month, month and a weekend flag from the bank feed's raw dates."""
    feed_df = read_table(spark, data_dir, "bank_feed")
    dates_df = feed_df.select(
        "row_no", parse_us_date(col("txn_date")).alias("txn_date")
    )
    return dates_df.withColumns(calendar_columns(col("txn_date")))


def encode_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a label encoder on the training split and return the encoded and decoded labels of both splits.

    Test classes unseen in training are encoded as null. Writes ``classes`` and ``unseen_classes`` as CSV.
    """
    out_dir = out_dir or new_scratch_path(spark, "labels")
    train_df, test_df = read_splits(spark, data_dir)
    encoder, test_counts = run_concurrently(
        spark,
        lambda: LabelCodes.fit(train_df),
        lambda: count_classes(test_df, "category"),
    )
    unseen_counts = {
        name: test_counts[name]
        for name in sorted(test_counts.keys() - set(encoder.names))
    }
    if unseen_counts:
        logger.warning(
            "The test split has classes that training lacks: %s", unseen_counts
        )

    classes_df = local_frame(
        spark, enumerate(encoder.names), "label int, category string"
    )
    unseen_classes_df = local_frame(
        spark, unseen_counts.items(), "category string, test_rows bigint"
    )
    run_concurrently(
        spark,
        lambda: write_report(classes_df, f"{out_dir}/classes", ["label"]),
        lambda: write_report(
            unseen_classes_df, f"{out_dir}/unseen_classes", ["category"]
        ),
    )
    encoded_df = union_splits(train_df, test_df).select(
        "split", "txn_id", encoder.encode(col("category")).alias("label")
    )
    return encoded_df.withColumn("decoded", encoder.decode(col("label")))


def term_vocabulary(
    spark: SparkSession,
    data_dir: str,
    max_terms: int = DEFAULT_MAX_TERMS,
    min_rows: int = 2,
    max_words: int = 2,
) -> DataFrame:
    """Return the most frequent n-grams in the training descriptions, with their counts and IDF."""
    settings = VocabularySettings(max_terms, min_rows, max_words)
    return fit_vocabulary(read_table(spark, data_dir, "train_set"), settings)


def tfidf_weights(
    spark: SparkSession, data_dir: str, max_terms: int = LARGE_VOCABULARY
) -> DataFrame:
    """Compute TF-IDF weights for each test description using the training vocabulary."""
    train_df, test_df = read_splits(spark, data_dir)
    tfidf = TermWeights.fit(train_df, VocabularySettings(max_terms))
    terms_df = local_frame(spark, enumerate(tfidf.terms), "slot int, term string")
    entries_df = tfidf.transform(test_df, "entries").select(
        "txn_id", inline_outer("entries")
    )
    return entries_df.join(terms_df, "slot").select("txn_id", "term", "weight")


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (DEFAULT_MAX_TERMS, LARGE_VOCABULARY),
) -> DataFrame:
    """Compute the share of test term occurrences covered by the vocabulary, per size limit and class."""
    train_df, test_df = read_splits(spark, data_dir)
    # When ranked by frequency, each smaller vocabulary is a prefix of the largest, so one scan covers every size.
    vocabulary_df = fit_vocabulary(train_df, VocabularySettings(max(caps)))
    ranked_terms = [
        row.term for row in vocabulary_df.orderBy(desc("occurrences"), "term").collect()
    ]

    in_vocab_counts = zip_with(
        "slots",
        "counts",
        lambda rank, count: when(rank < col("cap"), count).otherwise(0),
    )
    return (
        with_term_counts(test_df, ranked_terms, VocabularySettings())
        .withColumn("cap", explode(lit(sorted(set(caps)))))
        .withColumn(
            "known",
            aggregate(in_vocab_counts, lit(0.0), lambda acc, count: acc + count).cast(
                "bigint"
            ),
        )
        .groupBy("cap", "category")
        .agg(
            F.count("*").alias("test_rows"),
            count_if(col("known") == 0).alias("blank_rows"),
            F.sum(size("terms")).alias("occurrences"),
            F.sum("known").alias("known"),
        )
        .withColumn("coverage", safe_divide("known", "occurrences"))
    )


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the types, accounts and sources in both splits with their one-hot index (null if unseen in training)."""
    train_df, test_df = read_splits(spark, data_dir)
    is_test = col("split") == "test"
    return (
        unpivot_categorical_fields(union_splits(train_df, test_df), "split")
        .groupBy("field", "value")
        .agg(
            count_if(~is_test).alias("train_rows"), count_if(is_test).alias("test_rows")
        )
        .join(fit_category_levels(train_df), ["field", "value"], "left")
        .select("field", "value", "slot", "train_rows", "test_rows")
    )


def scale_numeric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the test split's amount and calendar features using the training mean and standard deviation.

    Writes the means and standard deviations as the CSV report ``scaling``.
    """
    train_df, test_df = read_splits(spark, data_dir)
    scaler = Scaler.fit(train_df)
    moments = [(name, *mean_and_std) for name, mean_and_std in scaler.moments.items()]
    path = f"{out_dir or new_scratch_path(spark, 'scaling')}/scaling"
    write_report(
        local_frame(spark, moments, "feature string, mean double, deviation double"),
        path,
        ["feature"],
    )
    return test_df.select(
        "txn_id",
        *(column.alias(f"{name}_z") for name, column in scaler.columns().items()),
    )
