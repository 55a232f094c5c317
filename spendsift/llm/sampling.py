"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from spendsift.workspace import cached, collect_bounded, local_frame

MAX_CLASSES = 1_000

_DRAWS = 2**40


@dataclass(frozen=True)
class SampleSize:
    """Maximum document count and text bytes for a training sample. Both limits are split evenly across classes."""

    rows: int = 20_000
    text_bytes: int = 2**25


@dataclass(frozen=True)
class Sample:
    """A stratified sample of labelled documents.

    ``rows`` has ``text``, ``label`` (an index into ``classes``) and ``rank``, which numbers the documents of a class
    in random order. ``weights`` holds each class's sampling weight: labelled documents per sampled document.
    """

    rows: DataFrame
    classes: list
    weights: list[float]


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, size: SampleSize
) -> Sample:
    """Sample whole documents (``doc_id``, ``text``) that have a label (``doc_id``, ``label``) by hashing their ids.

    Null ids and null labels are skipped, and an id with several labels uses the maximum. Only ids and lengths are
    shuffled; the texts are fetched by a broadcast join with at most ``size.rows`` sampled ids.
    """
    doc_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.sum(zeroifnull(octet_length("text")) + 1).alias("bytes")
    )
    with cached(doc_sizes.join(doc_labels, "doc_id")) as candidates:
        class_counts = dict(
            sorted(
                collect_bounded(
                    candidates.groupBy("label").count(), MAX_CLASSES, "classes"
                )
            )
        )
        quota = SampleSize(
            size.rows // max(len(class_counts), 1),
            size.text_bytes // max(len(class_counts), 1),
        )
        oversampled = (
            _oversample_candidates(candidates, class_counts, quota.rows)
            if class_counts
            else []
        )

    selected = []
    row_counts = Counter()
    byte_counts = Counter()
    for doc_id, length, label in oversampled:
        if (
            row_counts[label] < quota.rows
            and byte_counts[label] + length <= quota.text_bytes
        ):
            selected.append((doc_id, label, row_counts[label]))
            row_counts[label] += 1
            byte_counts[label] += length

    label_codes = {label: code for code, label in enumerate(sorted(row_counts))}
    encoded_rows = [
        (doc_id, label_codes[label], rank) for doc_id, label, rank in selected
    ]
    sampled_ids = local_frame(
        docs.sparkSession, encoded_rows, "doc_id long, label int, rank int"
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .drop("doc_id")
    )
    return Sample(
        texts,
        list(label_codes),
        [class_counts[label] / row_counts[label] for label in label_codes],
    )


def _oversample_candidates(
    candidates: DataFrame, class_counts: dict, rows_per_class: int
) -> list[Row]:
    """Collect slightly more than ``rows_per_class`` candidates from each class, ordered by hash."""
    expected = 1.25 * rows_per_class + 20
    rates = create_map(
        *(
            lit(x)
            for label, count in class_counts.items()
            for x in (label, expected / count)
        )
    )
    uniform_hash = pmod(xxhash64("doc_id"), lit(_DRAWS)) / _DRAWS
    sampled = candidates.where(uniform_hash < rates[col("label")]).orderBy(
        uniform_hash, "doc_id"
    )
    return sampled.select("doc_id", "bytes", "label").take(
        int(2 * expected * len(class_counts))
    )
