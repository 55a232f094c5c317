"""Language identification with a string kernel.

Uses the blended-spectrum presence kernel: the number of distinct byte n-grams (lengths 1 to 4) shared by two
lowercased texts, normalized so that self-similarity is 1. Each language gets a one-vs-rest ridge regression.
The Nystroem approximation keeps the regressions small by using only the similarities to a few landmark texts
as features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spendsift.llm.batches import map_text_rows, map_texts
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.sampling import Sample, SampleSize, draw_labelled_sample
from spendsift.tasks import broadcast

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_COLUMN_BITS = 16
_COLUMNS = 2**_COLUMN_BITS
_TEXTS_PER_BLOCK = 16

# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Linear language classifier with one weight per hashed n-gram feature and language.

    Raw scores are ``(presence @ landmarks.T) @ coefficients``. ``weights`` precomputes the product of the last two
    factors, so inference cost is independent of the number of landmarks.
    """

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_landmarks: int = 256,
        ridge: float = 0.01,
        sample_size: SampleSize = SampleSize(),
    ) -> LanguageIdentifier:
        """Fit on up to ``sample_size`` rows of ``docs`` (``doc_id``, ``text``, ``lang``) with a known language.

        ``num_landmarks`` is split evenly across languages, with at least one each. Spark aggregates the normal
        equations, which have one row per landmark. With no labeled rows, the model always predicts ``und``.
        """
        labels = docs.where(col("text").rlike(r"\p{L}")).select(
            "doc_id", col("lang").alias("label")
        )
        sample = draw_labelled_sample(docs, labels, sample_size)
        if not sample.classes:
            return cls([UNDETERMINED], np.zeros((_COLUMNS, 1), np.float32))
        landmarks = _select_landmarks(
            sample, max(num_landmarks // len(sample.classes), 1)
        )
        gram_matrix, rhs = np.hsplit(
            _normal_equations(sample, landmarks), [len(landmarks)]
        )
        coefficients = np.linalg.lstsq(
            gram_matrix + ridge * _kernel(landmarks, landmarks), rhs, rcond=1e-10
        )[0]
        weights = np.zeros((_COLUMNS, len(sample.classes)))
        for landmark, landmark_coefficients in zip(landmarks, coefficients):
            feature_indices = np.flatnonzero(np.unpackbits(landmark))
            weights[feature_indices] += landmark_coefficients / np.sqrt(
                max(len(feature_indices), 1)
            )
        return cls(sample.classes, weights.astype(np.float32))

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang`` and ``score`` (the regression output clipped to [0, 1]) for each full text.

        Null texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts first.
        """
        broadcast_model = broadcast(spark, self)

        def identify_languages(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            outputs = np.vstack(
                [
                    block @ model.weights * _l2_scale_factors(block)
                    for block in presence_blocks(texts)
                ]
            )
            has_letter = pc.match_substring_regex(texts, r"\p{L}")
            language = pc.if_else(
                has_letter,
                pa.array(model.languages).take(outputs.argmax(axis=1)),
                UNDETERMINED,
            )
            score = pc.if_else(has_letter, outputs.max(axis=1).clip(0, 1), 0.0)
            return pa.StructArray.from_arrays([language, score], ["lang", "score"])

        return map_texts(
            spark, text, identify_languages, "struct<lang string, score double>"
        )


def presence_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a binary presence matrix of hashed n-gram features for each block of texts."""
    for start in range(0, len(texts), _TEXTS_PER_BLOCK):
        text_bytes = RaggedArray.of_bytes(
            pc.utf8_lower(texts.slice(start, _TEXTS_PER_BLOCK))
        )
        presence = np.zeros(len(text_bytes) * _COLUMNS, bool)
        row_starts = np.repeat(
            np.arange(len(text_bytes)) * _COLUMNS, text_bytes.lengths
        )
        ngrams = text_bytes.with_values(np.zeros(len(text_bytes.values), np.uint32))
        for _ in range(_LONGEST_NGRAM):
            ngrams = text_bytes.with_values(ngrams.previous(0) << 8 | text_bytes.values)
            presence[
                row_starts + (ngrams.values * _HASH_MULTIPLIER >> 32 - _COLUMN_BITS)
            ] = True
        yield presence.reshape(len(text_bytes), _COLUMNS).astype(np.float32)


def _l2_scale_factors(presence: np.ndarray) -> np.ndarray:
    """Return the L2 normalization factor of each row as a column vector."""
    return 1 / np.sqrt(
        np.maximum(presence @ np.ones((_COLUMNS, 1), np.float32), 1), dtype=float
    )


def _packed_presence(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [np.packbits(block > 0, axis=1) for block in presence_blocks(texts)]
    )


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel between bit-packed presence vectors. Popcount avoids a dense landmark matrix per task."""
    texts, landmarks = texts.view(np.uint64), landmarks.view(np.uint64)
    overlap = np.array(
        [np.bitwise_count(landmarks & text).sum(axis=1) for text in texts]
    )
    return overlap / np.sqrt(
        np.outer(
            *(np.bitwise_count(bits).sum(axis=1) for bits in (texts, landmarks))
        ).clip(1)
    )


def _select_landmarks(sample: Sample, per_language: int) -> np.ndarray:
    """Return the distinct bit-packed presence vectors of the first ``per_language`` texts in each language."""

    def pack_presence(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row.tobytes() for row in _packed_presence(batch["text"])]
        return pa.record_batch({"bits": pa.array(rows, pa.binary())})

    landmark_texts = sample.rows.where(col("rank") < per_language).select("text")
    packed = (
        map_text_rows(landmark_texts, pack_presence, "bits binary")
        .distinct()
        .orderBy("bits")
    )
    return np.array(
        [
            np.frombuffer(bits, np.uint8)
            for bits, in packed.take(per_language * len(sample.classes))
        ]
    )


def _normal_equations(sample: Sample, landmarks: np.ndarray) -> np.ndarray:
    """Compute ``K.T @ [K, Y]``, where K is the sample-by-landmark kernel matrix and Y holds the one-hot targets."""
    broadcast_landmarks = broadcast(sample.rows.sparkSession, landmarks)
    targets = np.eye(len(sample.classes))

    def compute_partial_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        kernel = _kernel(_packed_presence(batch["text"]), broadcast_landmarks.value)
        sums = kernel.T @ np.hstack([kernel, targets[batch["label"].to_numpy()]])
        return pa.record_batch(
            {"landmark": np.arange(len(sums)), "sums": pa.array(list(sums))}
        )

    partials = map_text_rows(
        sample.rows.select("text", "label"),
        compute_partial_sums,
        "landmark long, sums array<double>",
    )
    totals = dict(
        partials.groupBy("landmark")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array([totals[landmark].toArray() for landmark in range(len(landmarks))])
