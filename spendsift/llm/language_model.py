"""An n-gram language model that stores quantized counts in a log-frequency Bloom filter.

Spark counts every training n-gram without pruning, so the filter grows by about two bytes per distinct n-gram.
Small filters are broadcast. Above the broadcast threshold, lookups are shuffled to the filter's shards instead.
Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from spendsift.llm.batches import BATCH_BYTES, map_text_rows, map_texts, sanitize_text
from spendsift.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    assign_shards,
    estimate_counts,
)
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.words import distinct_with_inverse, ngram_hashes, word_hashes
from spendsift.tasks import broadcast
from spendsift.workspace import Store, materialize, scratch_tables

MAX_BROADCAST_FILTER_BYTES = 2**28
KEYS_PER_LANE = 2**21

_END_TOKEN = 0
_LENGTH_BITS = 3
_MIN_SHARDS = 512


def tokenize_and_hash(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text with an end token appended."""
    words = word_hashes(texts)
    return RaggedArray(
        np.insert(words.values, words.offsets[1:], _END_TOKEN),
        words.offsets + np.arange(len(words) + 1),
    )


@dataclass(frozen=True)
class Smoothing:
    """Converts n-gram counts to smoothed probabilities.

    Unigrams use additive smoothing with a pseudocount of 0.5. Each higher order is interpolated with the next lower
    one, as in Witten-Bell smoothing: ``(count + w * lower_order_prob) / (context_count + w)``. The weight ``w``
    approximates the number of distinct continuations of a context as ``backoff * sqrt(context_count)``.
    """

    order: int
    backoff: float
    train_tokens: int
    distinct_tokens: int

    def log_probabilities(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the log10 probability of each text. ``lookup_levels`` maps keys to their quantized counts."""

        def lookup_counts(keys: RaggedArray) -> np.ndarray:
            distinct_keys, inverse_indices = distinct_with_inverse(keys.values)
            return estimate_counts(lookup_levels(distinct_keys))[inverse_indices]

        tokens, *higher_order_keys = _ngram_keys(texts, self.order)
        counts = lookup_counts(tokens)
        num_train_texts = counts[
            -1
        ]  # Every text ends with one end token, in both training and scoring
        probability = np.minimum(
            (counts + 0.5) / (self.train_tokens + 0.5 * (self.distinct_tokens + 1)), 1
        )
        for keys in higher_order_keys:
            context_counts = tokens.with_values(counts).previous(num_train_texts)
            # An n-gram is never more frequent than its prefix or suffix, so capping removes many false positives.
            counts = np.minimum(lookup_counts(keys), np.minimum(context_counts, counts))
            weight = self.backoff * np.sqrt(np.maximum(context_counts, 1))
            probability = (counts + weight * probability) / (context_counts + weight)
        return tokens.with_values(np.log10(probability)).sums()


@dataclass(frozen=True)
class BloomLanguageModel:
    """A materialized Bloom filter, one row (``shard``, ``words``) per non-empty shard, and its smoothing parameters."""

    shards: DataFrame
    shard_count: int
    filter_bytes: int
    smoothing: Smoothing

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 2, backoff: float = 16.0
    ) -> BloomLanguageModel:
        """Fit the model by counting n-grams of up to ``order`` tokens in the ``text`` column of ``docs``.

        Null texts are treated as empty and rows are not deduplicated. Empty input gives every text probability 1.
        """
        if not 1 <= order < 2**_LENGTH_BITS or backoff <= 0:
            raise ValueError(
                f"order must be from 1 to {2**_LENGTH_BITS - 1}, and backoff positive."
            )
        shard_count = max(_batch_count(docs), _MIN_SHARDS)
        # Pre-aggregate each batch so that a frequent n-gram is shuffled only once per batch. Packing the
        # counts into arrays halves the shuffle size.
        partial_counts = map_text_rows(
            docs.select("text"),
            partial(_count_ngrams, order, shard_count),
            "shard long, keys array<long>, counts array<int>",
        )
        counts = (
            partial_counts.repartition("shard")
            .select("shard", inline(arrays_zip("keys", "counts")).alias("key", "count"))
            .groupBy("shard", "key")
            .agg(F.sum("count").alias("count"))
        )
        schema = (
            "shard long, words binary, bytes long, tokens long, distinct_tokens long"
        )
        shards = materialize(
            counts.groupBy("shard").applyInArrow(_build_shard_table, schema),
            "ngram-filter",
        )
        totals = shards.agg(
            *(
                zeroifnull(F.sum(name))
                for name in ("bytes", "tokens", "distinct_tokens")
            )
        )
        filter_bytes, train_tokens, distinct_tokens = totals.first()
        return cls(
            shards,
            shard_count,
            filter_bytes,
            Smoothing(order, backoff, train_tokens, distinct_tokens),
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_FILTER_BYTES
    ) -> DataFrame:
        """Return ``doc_id`` and ``score``, the log10 probability of the full ``text``.

        A null or empty text is scored as a single end token. Rows with the same ID, including null, are treated
        as one document and their scores are summed. Other columns are ignored.
        """
        score_rows = (
            self._score_in_place
            if self.filter_bytes <= max_broadcast_bytes
            else self._score_by_shuffle
        )
        return score_rows(docs).groupBy("doc_id").agg(F.sum("score").alias("score"))

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        broadcast_filter = broadcast(docs.sparkSession, self._whole_filter())

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                smoothing.log_probabilities(texts, broadcast_filter.value.levels)
            )

        return docs.select(
            "doc_id",
            map_texts(docs.sparkSession, "text", score_texts, "double").alias("score"),
        )

    def _whole_filter(self) -> LogFrequencyFilter:
        sizes = np.ones(self.shard_count, np.int64)
        for shard, num_bytes in self.shards.select("shard", "bytes").collect():
            sizes[shard] = num_bytes // 8
        merged = LogFrequencyFilter(
            np.zeros(sizes.sum(), np.uint64), np.append(0, np.cumsum(sizes))
        )
        for shard, words in self.shards.select("shard", "words").toLocalIterator():
            merged.words[merged.offsets[shard] : merged.offsets[shard + 1]] = (
                np.frombuffer(words, np.uint64)
            )
        return merged

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        """Look up each batch's distinct keys in the shards, then cogroup the results with the batch to score it."""
        smoothing = self.smoothing
        shard_count = self.shard_count

        def build_probes(texts: pa.Table) -> pa.Table:
            shard_keys = _count_ngrams(
                smoothing.order, shard_count, texts.combine_chunks().to_batches()[0]
            )
            batch_ids = pa.repeat(texts["batch"][0], len(shard_keys))
            return pa.table(
                {
                    "batch": batch_ids,
                    "shard": shard_keys["shard"],
                    "keys": shard_keys["keys"],
                }
            )

        def score_texts(texts: pa.Table, results: pa.Table) -> pa.Table:
            keys, levels = (
                RaggedArray.of_lists(results["keys"]).values,
                RaggedArray.of_lists(results["levels"]).values,
            )
            sort_indices = np.argsort(keys)
            keys, levels = keys[sort_indices], levels[sort_indices]
            scores = smoothing.log_probabilities(
                texts["text"].combine_chunks(),
                lambda queries: levels[np.searchsorted(keys, queries.view(np.int64))],
            )
            return pa.table({"doc_id": texts["doc_id"], "score": scores})

        batch_id = pmod(xxhash64("doc_id", "text"), lit(_batch_count(docs)))

        def assign_batches() -> DataFrame:
            return docs.select(
                col("doc_id").cast("long"),
                sanitize_text("text").alias("text"),
                batch_id.alias("batch"),
            )

        with scratch_tables(docs.sparkSession, "ngram-probes") as store:
            probes = store(
                assign_batches()
                .groupBy("batch")
                .applyInArrow(build_probes, "batch long, shard long, keys array<long>")
            )
            probe_groups, shard_groups = (
                df.groupBy("shard", "lane")
                for df in salt_skewed_shards(probes, self.shards, store)
            )
            schema = "batch long, keys array<long>, levels array<byte>"
            probe_results = probe_groups.cogroup(shard_groups).applyInArrow(
                _probe_shard, schema
            )
            cogrouped = (
                assign_batches()
                .groupBy("batch")
                .cogroup(probe_results.groupBy("batch"))
            )
            return materialize(
                cogrouped.applyInArrow(score_texts, "doc_id long, score double"),
                "ngram-scores",
            )


def salt_skewed_shards(
    asked: DataFrame, shards: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Add a ``lane`` salt to the probes (``batch``, ``shard``, ``keys``) and replicate each shard per salt value.

    Every batch looks up the most frequent n-grams, so the load on their shards grows with the corpus. Each shard
    gets one salt value per ``KEYS_PER_LANE`` requested keys.
    """
    salt_counts = store(
        asked.groupBy("shard").agg(
            ceil(F.sum(size("keys")) / KEYS_PER_LANE).alias("lanes")
        )
    )
    probe_salt = pmod(xxhash64("batch"), "lanes")
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    return (
        asked.join(salt_counts, "shard").select(
            "shard", probe_salt.alias("lane"), "batch", "keys"
        ),
        shards.join(salt_counts, "shard").select(
            "shard", all_salts.alias("lane"), "words"
        ),
    )


def _batch_count(docs: DataFrame) -> int:
    text_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0]
    return (text_bytes or 0) // BATCH_BYTES + 1


def _ngram_keys(texts: pa.Array, order: int) -> list[RaggedArray]:
    """Return the filter keys of the n-grams ending at each token. The low bits encode the n-gram length."""
    hashes_by_order = ngram_hashes(tokenize_and_hash(texts), order)
    return [
        hashes.with_values(hashes.values << _LENGTH_BITS | n)
        for n, hashes in enumerate(hashes_by_order, 1)
    ]


def _count_ngrams(
    order: int, shard_count: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    all_keys = np.concatenate(
        [ngrams.values for ngrams in _ngram_keys(batch["text"], order)]
    )
    keys, counts = np.unique(all_keys, return_counts=True)
    shards = assign_shards(keys, shard_count)
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    offsets = np.append(shard_starts, len(keys))
    keys = RaggedArray(keys, offsets)
    counts = RaggedArray(counts.astype(np.int32), offsets)
    return pa.record_batch(
        {
            "shard": shards[shard_starts],
            "keys": keys.to_arrow(),
            "counts": counts.to_arrow(),
        }
    )


def _build_shard_table(ngrams: pa.Table) -> pa.Table:
    keys = ngrams["key"].to_numpy().view(np.uint64)
    counts = ngrams["count"].to_numpy()
    words = build_shard(keys, counts)
    token_counts = counts[keys & 2**_LENGTH_BITS - 1 == 1]
    shard = {
        "shard": ngrams["shard"][0].as_py(),
        "words": words.tobytes(),
        "bytes": words.nbytes,
        "tokens": token_counts.sum(),
        "distinct_tokens": len(token_counts),
    }
    return pa.Table.from_pylist([shard])


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    words = np.frombuffer(
        shard["words"][0].as_py() if len(shard) else bytes(8), np.uint64
    )
    keys = RaggedArray.of_lists(asked["keys"])
    levels = keys.with_values(
        LogFrequencyFilter.of_shard(words).levels(keys.values.view(np.uint64))
    )
    return asked.select(["batch", "keys"]).append_column("levels", levels.to_arrow())
