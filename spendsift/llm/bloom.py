"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A key seen ``c`` times has level ``1 + floor(log2(c))`` and is inserted once for each level up to that one.
A lookup probes successive levels until the first miss, so levels are never underestimated. About 1% of
lookups overestimate the level because of false positives.

The filter is sharded by key, so each shard is built independently and sized for its own keys.
All bits of an entry are stored in one 64-bit word, so a probe costs one memory access.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendsift.llm.words import mix_bits

BITS_PER_ENTRY = 12

_BITS_SET = 5
_MAX_LEVEL = 63


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded Bloom filter. Shard ``i`` is ``words[offsets[i]:offsets[i + 1]]`` and has at least one word."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shard(cls, words: np.ndarray) -> LogFrequencyFilter:
        """Create a single-shard filter, which gives the same results as the full filter for that shard's keys."""
        return cls(words, np.array([0, len(words)]))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, the number of consecutive probe hits. Level 0 means the key was never seen."""
        shard_ids = assign_shards(keys, len(self.offsets) - 1)
        shard_starts = self.offsets[shard_ids]
        shard_sizes = np.diff(self.offsets).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        hits = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_indices, masks = _word_index_and_mask(
                keys[hits], level, shard_sizes[hits]
            )
            hits = hits[self.words[shard_starts[hits] + word_indices] & masks == masks]
            if not len(hits):
                break
            levels[hits] = level
        return levels


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id. It is derived from the high bits, so sorted keys are grouped by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's array of 64-bit words from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_word_index_and_mask(keys, level, np.uint64(len(words)))
        )
    return words


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each level's range: 0, 1, 2 to 3, 4 to 7, and so on."""
    upper_bounds = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _word_index_and_mask(
    keys: np.ndarray, level: int, shard_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at ``level``, in a shard of ``shard_size`` words."""
    hashes = mix_bits(keys ^ mix_bits(np.array([level], np.uint64)))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * shard_size >> 32).view(np.int64), masks
