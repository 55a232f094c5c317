"""Vectorized 64-bit hashing of the words and n-grams in a batch of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendsift.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> WordSpans:
        """Tokenize into maximal runs of ``word_bytes``. A space is appended to each text so no word spans two texts."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        text = RaggedArray.of_bytes(pc.binary_join_element_wise(texts, empty, space))
        boundaries = np.flatnonzero(np.diff(word_bytes[text.values], prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(text, starts, ends, np.searchsorted(starts, text.offsets))

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_spans(self.text.values, self.starts, self.lengths), self.offsets
        )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return WordSpans.of(pc.ascii_lower(texts)).hashes()


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so every output bit depends on all input bits."""
    mixed = values + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` by summing its 8-byte chunks, each mixed with its offset from the end of the span."""
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix_bits(
            mix_bits(windows[offsets] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = RaggedArray(
        np.repeat(long_spans, num_extra_chunks),
        np.append(0, np.cumsum(num_extra_chunks)),
    )
    chunk_offsets = 8 * (spans.positions + 1)
    np.add.at(
        hashes,
        spans.values,
        hash_chunks(
            starts[spans.values] + chunk_offsets, lengths[spans.values] - chunk_offsets
        ),
    )
    return hashes


def ngram_hashes(tokens: RaggedArray, max_order: int) -> list[RaggedArray]:
    """Hash the n-gram ending at each token, for n from 1 to ``max_order``. Rows are left-padded with start tokens."""
    ngrams = [tokens]
    for order in range(2, max_order + 1):
        ngrams.append(
            tokens.with_values(
                mix_bits(ngrams[-1].previous(order) * _INCREMENT + tokens.values)
            )
        )
    return ngrams


def indicator_columns(features: Iterable[RaggedArray], bits: int) -> RaggedArray:
    """Bucket the hashes in ``features`` into ``2**bits`` columns and return each row's distinct column indices."""
    features = list(features)
    cells = np.concatenate(
        [
            part.owners << bits | (part.values >> 64 - bits).view(np.int64)
            for part in features
        ]
    )
    cells.sort()
    cells = cells[np.diff(cells, prepend=-1) != 0]
    offsets = np.searchsorted(cells, np.arange(len(features[0]) + 1) << bits)
    return RaggedArray((cells & 2**bits - 1).astype(np.int32), offsets)


def distinct_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the inverse indices. Hashing is faster here than NumPy's sort."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
