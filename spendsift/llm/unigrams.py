"""Unigram scoring from exact word counts, used as the baseline for evaluating a quantized language model."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, log10

from spendsift.llm.batches import map_text_rows
from spendsift.llm.language_model import tokenize_and_hash
from spendsift.llm.words import distinct_with_inverse
from spendsift.tasks import broadcast
from spendsift.workspace import materialize

MAX_BROADCAST_WORDS = 2**20

_SMOOTHING_PRIOR = 0.5


@dataclass(frozen=True)
class UnigramModel:
    """A materialized ``count`` per ``token`` (a 64-bit hash), and the vocabulary size per power-of-two minimum count."""

    counts: DataFrame
    train_tokens: int
    tokens_reaching: dict[int, int]

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the words and end tokens in the ``text`` column of ``docs``."""
        partial_counts = map_text_rows(
            docs.select("text"), _count_tokens, "token long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        histogram = (
            counts.groupBy(length(F.bin("count")) - 1)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        vocab_sizes = {
            2**power: sum(size for bucket, size, _ in histogram if bucket >= power)
            for power in range(63)
        }
        return cls(
            counts, sum(num_tokens for _, _, num_tokens in histogram), vocab_sizes
        )

    def score(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and ``score`` for each ``doc_id``.

        The score sums ``log10((count + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, for N training tokens and a
        vocabulary of size V. The most frequent words, which would be hot keys in a join, are looked up in a broadcast
        table of at most ``max_broadcast_words``; the rest are joined. A null or empty text has only the end token.
        Rows with the same id (including null) are summed, and other columns are ignored.
        """
        min_count = min(
            count
            for count, num_words in self.tokens_reaching.items()
            if num_words <= max_broadcast_words
        )
        is_common = col("count") >= min_count
        common_scores = materialize(
            _score_common_tokens(docs, self.counts.where(is_common)), "word-scores"
        )
        rare_scores = (
            common_scores.select("doc_id", explode("others").alias("token"))
            .join(self.counts.where(~is_common), "token")
            .select(
                "doc_id", lit(0), lit(1), log10(col("count") / _SMOOTHING_PRIOR + 1)
            )
        )
        oov_log_prob = math.log10(
            _SMOOTHING_PRIOR
            / (self.train_tokens + _SMOOTHING_PRIOR * (self.tokens_reaching[1] + 1))
        )
        return (
            common_scores.drop("others")
            .union(rare_scores)
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("n_tokens") * oov_log_prob + F.sum("gain")).alias("score"),
            )
        )


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, counts = np.unique(
        tokenize_and_hash(batch["text"]).values.view(np.int64), return_counts=True
    )
    return pa.record_batch({"token": tokens, "count": counts})


def _score_common_tokens(docs: DataFrame, common_counts: DataFrame) -> DataFrame:
    """For each row, sum the log-probability gain of common tokens over unseen ones and list the remaining tokens."""
    table = common_counts.toArrow().sort_by("token")
    # Append a zero-count sentinel so that searchsorted always returns a valid index.
    known_tokens = np.append(table["token"].to_numpy(), np.iinfo(np.int64).max)
    broadcast_vocab = broadcast(
        docs.sparkSession, (known_tokens, np.append(table["count"].to_numpy(), 0))
    )

    def look_up_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        (vocab, vocab_counts), tokens = broadcast_vocab.value, tokenize_and_hash(
            batch["text"]
        )
        distinct, inverse = distinct_with_inverse(tokens.values.view(np.int64))
        indices = np.searchsorted(vocab, distinct)
        counts = np.where(vocab[indices] == distinct, vocab_counts[indices], 0)[inverse]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.with_values(counts > 0).sums(),
                "gain": tokens.with_values(
                    np.log10(counts / _SMOOTHING_PRIOR + 1)
                ).sums(),
                "others": tokens.where(counts == 0).to_arrow(),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, gain double, others array<long>"
    return map_text_rows(
        docs.select(col("doc_id").cast("long"), "text"), look_up_tokens, schema
    )
