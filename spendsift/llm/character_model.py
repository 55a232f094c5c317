"""A character 4-gram language model, trained on full texts with Spark."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsift.llm.batches import map_text_rows
from spendsift.llm.ragged import RaggedArray

# The alphabet: a word boundary, the 26 letters, one symbol for digits and one for non-ASCII characters.
GAP, _DIGIT, _FOREIGN, _SYMBOLS = 0, 27, 28, 29

_ORDER = 4
_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_SYMBOL_OF_BYTE = bytes(
    (
        _FOREIGN
        if byte > 127
        else (
            _DIGIT
            if chr(byte).isdigit()
            else string.ascii_lowercase.find(chr(byte).lower()) + 1
        )
    )
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class CharacterModel:
    """A lookup table of the cost (negative log probability) of each symbol given its context.

    A context encodes the last three symbols of the current word as an integer and resets at each word boundary.
    The table has 29**4 entries regardless of corpus size.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit on the ``text`` column with Witten-Bell smoothing. An empty corpus yields a uniform distribution."""
        partial_counts = map_text_rows(
            docs.select("text"), _count_ngrams, "ngram long, count long"
        )
        counts_table = (
            partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(_CONTEXTS * _SYMBOLS)
        counts[counts_table["ngram"].to_numpy()] = counts_table["count"].to_numpy()
        probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            frequencies = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            n_types = np.maximum((frequencies > 0).sum(axis=-1, keepdims=True), 1)
            probabilities = (frequencies + n_types * probabilities) / (
                frequencies.sum(axis=-1, keepdims=True) + n_types
            )
        return cls(-np.log(probabilities, dtype=np.float32).ravel())

    def advance(self, context: int, text: bytes) -> tuple[int, float]:
        """Score ``text`` starting from ``context``, and return the updated context and total cost."""
        cost = 0.0
        for symbol in _encode_symbols(text):
            if symbol != GAP or context != GAP:
                ngram = context * _SYMBOLS + symbol
                cost += self.costs.item(ngram)
                context = ngram % _CONTEXTS if symbol != GAP else GAP
        return context, cost


def _encode_symbols(text: bytes) -> bytes:
    return text.translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES)


def _count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    padded_texts = RaggedArray.of_bytes(
        pc.binary_join_element_wise(batch["text"].cast(pa.string()), "", " ")
    )
    symbols = np.frombuffer(_encode_symbols(padded_texts.values.tobytes()), np.uint8)
    ngrams = symbols.astype(np.int32)
    inside_word = symbols != GAP
    for _ in range(_ORDER - 1):
        ngrams = np.roll(ngrams * inside_word, 1) * _SYMBOLS + symbols
    counts = np.bincount(ngrams)
    observed_ngrams = (
        np.flatnonzero(counts[1:]) + 1
    )  # Skip n-gram 0 (consecutive word boundaries)
    return pa.record_batch({"ngram": observed_ngrams, "count": counts[observed_ngrams]})
