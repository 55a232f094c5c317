"""Restore words obfuscated with leetspeak, letter spacing or repeated characters.

Obfuscation is modelled as a noisy channel. The possible decodings of a candidate word form a lattice, and the
Viterbi algorithm finds the one that minimises the sum of channel cost and character-model cost. All other words
have only one decoding and are copied unchanged.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from spendsift.llm.batches import map_texts
from spendsift.llm.character_model import GAP, CharacterModel
from spendsift.llm.words import WordSpans, byte_class
from spendsift.tasks import broadcast

# Maps each leetspeak symbol to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = " .-_*"

# Channel edit costs, as negative log probabilities. A symbol kept as a literal also has a cost, because it is
# only one of many symbols that the character model maps to the same class.
_LOOKALIKE_COST = 3.0
_REPETITION_COST = 3.0
_SPACING_COST = 0.5
_LITERAL_SYMBOL_COST = 2.0

_LETTER = byte_class(string.ascii_lowercase.encode())
_LOOKALIKE_SYMBOL = byte_class("".join(LOOKALIKES).encode())
_SEPARATOR = byte_class(SEPARATORS.encode())
_GLYPH = _LETTER | _LOOKALIKE_SYMBOL | byte_class(bytes(range(128, 256)))

_MIN_SPACED_GLYPHS = 3
_CACHED_WORDS, _MAX_CACHED_LENGTH = 2**17, 64


@dataclass
class Deobfuscator:
    """Deobfuscates text using a character language model."""

    model: CharacterModel

    def restored(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the full deobfuscated text with ASCII letters lowercased. Nulls become empty strings."""
        broadcast_deobfuscator = broadcast(spark, Deobfuscator(self.model))

        def restore_texts(texts: pa.Array) -> pa.Array:
            return broadcast_deobfuscator.value.restore(texts)

        return map_texts(spark, text, restore_texts, "string")

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate one Arrow batch of texts. See :meth:`restored`."""
        words = WordSpans.of(pc.ascii_lower(texts), _GLYPH)
        starts, ends = _find_candidate_spans(words)
        data = words.text.values.tobytes()
        offsets = words.text.offsets.tolist()
        spans = list(zip(starts.tolist(), ends.tolist()))
        span_offsets = np.searchsorted(starts, offsets).tolist()
        restored = []
        for row in range(len(texts)):
            parts, cursor = [], offsets[row]
            for start, end in spans[span_offsets[row] : span_offsets[row + 1]]:
                decode = (
                    self._decode_once
                    if end - start <= _MAX_CACHED_LENGTH
                    else self.decode
                )
                parts += [data[cursor:start], decode(data[start:end])]
                cursor = end
            restored.append(b"".join([*parts, data[cursor : offsets[row + 1] - 1]]))
        return pa.array(restored, pa.string())

    def decode(self, observed: bytes) -> bytes:
        """Return the minimum-cost (Viterbi) decoding of a span between two word boundaries."""
        paths = {GAP: (0.0, None)}
        for candidates in [*build_lattice(observed), [(b" ", 0.0)]]:
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for segment, channel_cost in candidates:
                    next_context, model_cost = self.model.advance(context, segment)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (segment, backpointer)
            paths = next_paths
        segments, (_, backpointer) = [], paths[GAP][1]
        while backpointer:
            segment, backpointer = backpointer
            segments.append(segment)
        return b"".join(reversed(segments))

    @cached_property
    def _decode_once(self):
        return lru_cache(_CACHED_WORDS)(self.decode)


def build_lattice(observed: bytes) -> list[list[tuple[bytes, float]]]:
    """Return the candidate decodings and their channel costs for each run of identical bytes."""
    lattice = []
    for byte, run in groupby(observed):
        character, run = chr(byte), bytes(run)
        candidates = [(run, _LITERAL_SYMBOL_COST * (character in LOOKALIKES))]
        if character in SEPARATORS:
            candidates.append((b"", _SPACING_COST))
        for letter in LOOKALIKES.get(character, character if _LETTER[byte] else ""):
            for repeat_count in range(1, min(len(run), 2) + 1):
                cost = _LOOKALIKE_COST * (letter != character) + _REPETITION_COST * (
                    repeat_count < len(run)
                )
                candidates += [(letter.encode() * repeat_count, cost)] if cost else []
        lattice.append(candidates)
    return lattice


def _find_candidate_spans(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of spaced-out letters, mixed symbol-letter words and words with a tripled letter."""
    data = words.text.values
    is_candidate = np.zeros(len(words.starts), bool)
    symbol_idx = np.flatnonzero(_LOOKALIKE_SYMBOL[data])
    # Treat a trailing exclamation mark as punctuation, not leetspeak.
    mixed = symbol_idx[
        _LETTER[data[symbol_idx + 1]]
        | (_LETTER[data[symbol_idx - 1]] & (data[symbol_idx] != ord("!")))
    ]
    tripled = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    is_candidate[
        np.searchsorted(
            words.ends, np.append(mixed, tripled[_LETTER[data[tripled]]]), "right"
        )
    ] = True

    is_single = words.lengths == 1
    is_spaced = (
        is_single[:-1]
        & is_single[1:]
        & (np.diff(words.starts) == 2)
        & _SEPARATOR[data[words.ends[:-1]]]
    )
    last_word_idx = np.arange(len(is_candidate))
    for first, last in (
        np.flatnonzero(np.diff(is_spaced, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        if (
            last - first + 1 >= _MIN_SPACED_GLYPHS
            and _LETTER[data[words.starts[first : last + 1]]].any()
        ):
            is_candidate[first], last_word_idx[first] = True, last
    return words.starts[is_candidate], words.ends[last_word_idx[is_candidate]]
