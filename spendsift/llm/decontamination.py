"""Detect benchmark questions and answers in training documents.

Every word n-gram (sliding window) in the benchmark becomes a pattern in an Aho-Corasick automaton. Each document is
normalised and scanned once within its partition, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from spendsift.llm.batches import map_text_rows
from spendsift.tasks import broadcast
from spendsift.workspace import materialize, scratch_tables

# Each pattern byte uses up to about 60 bytes of memory in the automaton.
MAX_PATTERN_BYTES = 2**22

# Word characters are ASCII letters, digits and all non-ASCII characters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_WORD = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPAN_TYPE = f"struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_ratio: float = 0.05,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Find n-gram overlap between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. A word matches if it is part of an n-gram of ``ngram_size`` words
    that also occurs in an item; shorter items must match in full. An item's question and answer may be separate
    rows with the same id. Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``spans`` and
    ``contaminated``, which is true if the fraction of matched words is nonzero and at least ``min_overlap_ratio``.
    A span is a maximal run of matched words: ``[first_word, end_word)`` in words, and ``[start, end)`` in code
    points of the original text.

    Null texts have no words, and an empty benchmark matches nothing. Items with a null id still match but are
    omitted from ``item_ids``. Rows are deduplicated by id and text, null ids are kept, and other columns are ignored.
    Patterns totalling more than ``max_pattern_bytes`` are partitioned across several automata, which takes one scan
    each and does not change the result.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    scans = [
        _scan_for_patterns(texts, patterns)
        for patterns in _partition_patterns(benchmark, ngram_size, max_pattern_bytes)
    ]
    merged = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
            _merge_spans(flatten(collect_set("spans"))).alias("spans"),
        )
    )
    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    threshold = Fraction(min_overlap_ratio).limit_denominator(10_000)
    n_hit = col("n_hit")
    doc_stats = merged.select(
        "doc_id", "n_words", hit_count.alias("n_hit"), "item_ids", "spans"
    )
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return doc_stats.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents flagged as contaminated in ``findings``, using a null-safe anti join on ``doc_id``."""
    contaminated_ids = materialize(
        findings.where("contaminated").select("doc_id"), "contaminated-ids"
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


@dataclass
class _PatternSet:
    """Normalised n-grams mapped to the items that contain them. The automaton is built once per worker."""

    items_by_window: dict[str, list[str]]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for ngram in self.items_by_window:
            automaton.add_word(ngram, ngram)
        automaton.make_automaton()
        return automaton

    def scan(
        self, text: bytes
    ) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Return the word count, matched item ids and matched spans for ``text``."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = _join_and_pad_words(words)
        hits = list(self.automaton.iter(normalized)) if self.items_by_window else []
        if not hits:
            return len(words), [], []
        item_ids = {
            item_id
            for ngram in {ngram for _, ngram in hits}
            for item_id in self.items_by_window[ngram]
        }
        # A match extends from the space before its first word to the space after its last.
        spaces = np.cumsum([0, *(len(word) + 1 for word in words)])
        starts = np.searchsorted(
            spaces, [last + 1 - len(ngram) for last, ngram in hits]
        )
        ends = np.searchsorted(spaces, [last for last, _ in hits])
        covered = (
            np.cumsum(
                np.bincount(starts, minlength=len(spaces))
                - np.bincount(ends, minlength=len(spaces))
            )
            > 0
        )
        runs = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
        offsets = [word.span() for word in _WORD.finditer(text.decode())]
        return (
            len(words),
            sorted(item_ids),
            [
                (first, end, offsets[first][0], offsets[end - 1][1])
                for first, end in runs
            ],
        )


def _join_and_pad_words(words: Iterable[bytes]) -> str:
    """Join and pad words with spaces so patterns match only whole words. Decodes to one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _partition_patterns(
    benchmark: DataFrame, ngram_size: int, max_pattern_bytes: int
) -> Iterator[_PatternSet]:
    """Hash-partition the benchmark's n-grams into pattern sets of up to roughly ``max_pattern_bytes`` each."""

    def extract_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            starts = range(max(len(words) - ngram_size, 0) + 1) if words else ()
            ngrams.append(
                [
                    _join_and_pad_words(words[start : start + ngram_size])
                    for start in starts
                ]
            )
        return pa.record_batch(
            {
                "item_id": batch["item_id"],
                "windows": pa.array(ngrams, pa.list_(pa.string())),
            }
        )

    items = benchmark.select(col("item_id").cast("string"), "text")
    item_ngrams = map_text_rows(
        items, extract_ngrams, "item_id string, windows array<string>"
    )
    with scratch_tables(benchmark.sparkSession, "benchmark-windows") as store:
        ngrams = store(
            item_ngrams.select(explode("windows").alias("window"), "item_id").distinct()
        )
        n_partitions = (
            ngrams.agg(F.sum(length("window"))).first()[0] or 0
        ) // max_pattern_bytes + 1
        for partition in range(n_partitions):
            items_by_ngram = defaultdict(list)
            for ngram, item_id in ngrams.where(
                pmod(xxhash64("*"), lit(n_partitions)) == partition
            ).collect():
                items_by_ngram[ngram] += [] if item_id is None else [item_id]
            yield _PatternSet(dict(items_by_ngram))


def _scan_for_patterns(texts: DataFrame, patterns: _PatternSet) -> DataFrame:
    broadcast_patterns = broadcast(texts.sparkSession, patterns)

    def scan_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        span = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
        fields = pa.struct(
            [
                ("n_words", pa.int64()),
                ("item_ids", pa.list_(pa.string())),
                ("spans", pa.list_(span)),
            ]
        )
        results = pa.array(
            map(
                broadcast_patterns.value.scan,
                batch["text"].cast(pa.binary()).to_pylist(),
            ),
            fields,
        )
        columns = [batch["doc_id"], batch["text_hash"], *results.flatten()]
        return pa.record_batch(columns, ["doc_id", "text_hash", *fields.names])

    schema = f"doc_id long, text_hash long, n_words long, item_ids array<string>, spans array<{_SPAN_TYPE}>"
    return map_text_rows(texts, scan_texts, schema)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A start greater than the preceding end marks a gap in coverage, and
    each merged span extends from one gap to the next.
    """
    starts = sort_array(
        transform(spans, lambda span: span.dropFields("end_word", "end"))
    )
    ends = sort_array(
        transform(spans, lambda span: span.dropFields("first_word", "start"))
    )
    boundary_pairs = zip_with(
        array_prepend(ends, None),
        starts,
        lambda left, right: struct(left.alias("left"), right.alias("right")),
    )
    gaps = F.filter(
        boundary_pairs,
        lambda pair: coalesce(pair.left.end_word < pair.right.first_word, lit(True)),
    )

    def build_span(gap: Column, next_gap: Column) -> Column:
        bounds = struct(
            gap.right.first_word,
            next_gap.left.end_word,
            gap.right.start,
            next_gap.left.end,
        )
        return bounds.cast(_SPAN_TYPE)

    return zip_with(
        F.slice(gaps, 1, size(gaps) - 1), F.slice(gaps, 2, size(gaps) - 1), build_span
    )
