"""Ragged arrays stored as NumPy values and offsets, matching Arrow's list layout."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the UTF-8 bytes of each text. The input must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric Arrow list array. The input must not contain nulls."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            np.append(0, np.cumsum(lists.value_lengths().to_numpy())),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, mask: np.ndarray) -> RaggedArray:
        """Select rows with a boolean mask."""
        return RaggedArray(
            self.values[np.repeat(mask, self.lengths)],
            np.append(0, np.cumsum(self.lengths[mask])),
        )

    def previous(self, fill_value: float) -> np.ndarray:
        """Return the values lagged by one within each row, with ``fill_value`` at the start of each row."""
        shifted = np.roll(self.values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = fill_value
        return shifted

    def sums(self) -> np.ndarray:
        """Return the sum of each row, computed independently of the other rows in the batch."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. uint64 hashes are viewed as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)
