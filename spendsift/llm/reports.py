"""Jobs that each apply one operator to a full table in a data directory and return one verifiable row per input.

Large outputs, such as token IDs, are reduced to SHA-256 digests so that runs can be compared cheaply. Jobs that
fit a model exclude one fifth of the documents from training and mark them as ``held_out``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from spendsift.llm.bpe import BpeTokenizer
from spendsift.llm.chat_layouts import normalize_turns
from spendsift.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from spendsift.llm.decontamination import find_contamination
from spendsift.llm.language_id import LanguageIdentifier
from spendsift.llm.language_model import BloomLanguageModel
from spendsift.llm.nbsvm import NbsvmClassifier
from spendsift.llm.near_duplicates import find_near_duplicates
from spendsift.llm.quality import fit_quality_classifier
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.search import quantize, top_inner_products
from spendsift.llm.secret_scan import find_secrets
from spendsift.llm.tables import read_corpus_table
from spendsift.llm.toxicity import fit_toxicity_classifier
from spendsift.llm.unigrams import UnigramModel
from spendsift.workspace import repartition_for_compute

_FOLDS = 5
_BASE_SECRET_KINDS = ("assign", "access", "hex")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the Bloom filter language model and an exact unigram baseline (``base_score``)."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1)
    unigrams = UnigramModel.fit(docs.where(~held_out))
    model = BloomLanguageModel.fit(docs.where(~held_out))
    scores = (
        unigrams.score(docs)
        .withColumnRenamed("score", "base_score")
        .join(model.score(docs), "doc_id")
    )
    train_tokens = lit(unigrams.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Fit a classifier on the quality labels and predict the probability that each document is high quality."""
    docs = _read_documents(spark, data_dir)
    return _classify_documents(
        docs,
        fit_quality_classifier(docs, _read_training_labels(spark, data_dir, "quality")),
        threshold,
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict the probability that each document is toxic, after normalizing obfuscated words."""
    docs = _read_documents(spark, data_dir)
    return _classify_documents(
        docs,
        fit_toxicity_classifier(docs, _read_training_labels(spark, data_dir, "toxic")),
        threshold,
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents with a shingle Jaccard similarity of at least 0.8, and mark one per group to keep."""
    return find_near_duplicates(_read_documents(spark, data_dir), shingle_words)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the three generic kinds."""
    findings = _read_documents(spark, data_dir).select(
        "doc_id", find_secrets(spark, "text").alias("secrets")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text alone."""
    docs = _read_documents(spark, data_dir)
    prediction = LanguageIdentifier.fit(docs.where(~_in_fold(0))).predict(spark, "text")
    predictions = docs.select("doc_id", prediction.alias("prediction"))
    return predictions.select(
        "doc_id",
        _in_fold(0),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Format chat records in any supported layout, parse the result back, and hash each conversation.

    ``turns_sha256`` covers every role and text, and ``loss_sha256`` the texts under the loss mask. Hashing needs
    a single input value, so this is the only place where a conversation's chunks are aggregated into one row.
    """
    chunks = format_conversations(normalize_turns(records))
    turns = parse_turns("formatted")
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )

    def concat_in_order(texts: Column) -> Column:
        sortable_chunk = struct(
            col("piece").isNull(), "piece", array_join(texts, "").alias("text")
        )
        return array_join(sort_array(collect_list(sortable_chunk)).text, "")

    loss_text = concat_in_order(extract_loss_texts("formatted", "loss_spans"))
    return chunks.groupBy("conv_id").agg(
        F.sum(size(turns)).alias("n_turns"),
        sha2(concat_in_order(lines), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items they match."""
    findings = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return findings.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose ID is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document with a byte-level BPE vocabulary, and hash both results."""
    tokenizer = BpeTokenizer(spark, vocabulary)
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        arrow_udf(_digest_ids, "string")("trip.ids").alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_compute(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % _FOLDS == fold).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~_in_fold(0)).select("doc_id", col(label_col).alias("label"))


def _classify_documents(
    docs: DataFrame, classifier: NbsvmClassifier, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id",
        _in_fold(0),
        classifier.probability(docs.sparkSession, "text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _digest_ids(id_lists: pa.Array) -> pa.Array:
    rows = RaggedArray.of_lists(id_lists).rows()
    return pa.array(
        [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in rows], pa.string()
    )
