"""Task-local sparse matrix blocks and their NumPy operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes gathered per chunk of a matrix product, small enough to fit in the CPU cache.
_GATHER_BYTES = 2**19

# Columns with more than this fraction of non-zero values are cheaper to multiply in dense form.
_DENSITY_THRESHOLD = 1 / 24


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` at a third of the cost of fancy indexing. Indices must be in bounds."""
    return values.take(indices, axis=0, mode="wrap")


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` of all spans."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))


def _find_column_indices(columns: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the index of each slot in the sorted ``columns``, or -1 if it is missing."""
    indices = np.searchsorted(columns, slots)
    return np.where(
        gather(np.append(columns, np.iinfo(np.int64).max), indices) == slots,
        indices,
        -1,
    ).astype(np.int32)


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: row ``i`` holds the entries in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_lengths(
        cls, lengths: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> SparseRows:
        """Build a matrix in which row ``i`` holds the next ``lengths[i]`` entries."""
        return cls(
            np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), slots, weights
        )

    @classmethod
    def from_arrow(cls, entries: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Build a matrix from the non-zero entries of an Arrow column. Slots must be sorted within each row."""
        flat = pc.list_flatten(entries)
        slots, weights = (
            np.asarray(pc.struct_field(flat, name)) for name in ("slot", "weight")
        )
        return cls.of_lengths(
            np.asarray(pc.list_value_length(entries)), slots, weights
        ).keeping(weights != 0)

    @classmethod
    def stacked(cls, parts: Sequence[SparseRows]) -> SparseRows:
        """Stack one or more matrices vertically, in order."""
        return cls.of_lengths(
            *map(
                np.concatenate,
                zip(*((part.lengths, part.slots, part.weights) for part in parts)),
            )
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array of ``(slot, weight)`` structs."""
        entries = pa.StructArray.from_arrays(
            [self.slots.astype(np.int32), self.weights], ["slot", "weight"]
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entries)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        indices = spans(self.offsets[rows], self.lengths[rows])
        return self.of_lengths(
            self.lengths[rows],
            gather(self.slots, indices),
            gather(self.weights, indices),
        )

    def within(self, rows: slice) -> SparseRows:
        """Return a contiguous slice of rows."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.slots[entries], self.weights[entries]
        )

    def followed_by(self, other: SparseRows) -> SparseRows:
        """Concatenate each row's entries with those of the corresponding row in ``other``."""
        interleaved = self.stacked([self, other]).take(
            np.arange(2 * len(self)).reshape(2, len(self)).T.ravel()
        )
        return SparseRows(
            self.offsets + other.offsets, interleaved.slots, interleaved.weights
        )

    def keeping(self, mask: np.ndarray) -> SparseRows:
        """Keep only the entries where ``mask`` is true."""
        if mask.all():
            return self
        idx = np.flatnonzero(mask)
        return SparseRows(
            np.searchsorted(idx, self.offsets),
            gather(self.slots, idx),
            gather(self.weights, idx),
        )

    def on_columns(self, columns: np.ndarray) -> SparseRows:
        """Select the slots in the sorted ``columns`` and reindex them by their position in that array."""
        if (
            len(self.slots)
            and self.slots.min() >= 0
            and (max_slot := self.slots.max()) < len(self.slots)
        ):
            # Entries outnumber slots, so build a lookup table to search for each slot only once.
            indices = gather(
                _find_column_indices(columns, np.arange(max_slot + 1)), self.slots
            )
        else:
            indices = _find_column_indices(columns, self.slots)
        return SparseRows(self.offsets, indices, self.weights).keeping(indices >= 0)

    def transposed(self, width: int) -> SparseRows:
        """Return the transpose, which has ``width`` rows."""
        order = np.argsort(self.slots.astype(np.min_scalar_type(width)), kind="stable")
        lengths = np.bincount(self.slots, minlength=width)
        return self.of_lengths(lengths, self.owners[order], self.weights[order])

    def to_dense(self, width: int) -> np.ndarray:
        """Convert to a dense array with ``width`` columns."""
        dense = np.zeros((len(self), width))
        dense[self.owners, self.slots] = self.weights
        return dense

    def toward(self, other: SparseRows, fractions: np.ndarray) -> SparseRows:
        """Linearly interpolate from each row to the corresponding row in ``other`` by its fraction."""
        row_indices, slots, starts, ends = self._aligned_with(other)
        weights = starts + fractions[row_indices] * (ends - starts)
        return self.of_lengths(
            np.bincount(row_indices, minlength=len(self)), slots, weights
        ).keeping(weights != 0)

    def distances_to(self, other: SparseRows) -> np.ndarray:
        """Return the row-wise Euclidean distances to ``other``, which are exactly 0 for equal rows."""
        row_indices, _, starts, ends = self._aligned_with(other)
        return np.sqrt(np.bincount(row_indices, (ends - starts) ** 2, len(self)))

    def _aligned_with(self, other: SparseRows) -> tuple[np.ndarray, ...]:
        """Outer-join entries on ``(row, slot)``, returning rows, slots and both sides' weights (0 if missing)."""
        keys = np.concatenate(
            [(side.owners << 32) + 2**31 + side.slots for side in (self, other)]
        )
        order = np.argsort(keys, kind="stable")
        is_first = np.diff(keys[order], prepend=-1) > 0
        unique_keys = keys[order[is_first]]
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_first) - 1
        left, right = np.zeros((2, len(unique_keys)))
        left[inverse[: len(self.slots)]], right[inverse[len(self.slots) :]] = (
            self.weights,
            other.weights,
        )
        return unique_keys >> 32, (unique_keys & 2**32 - 1) - 2**31, left, right

    @cached_property
    def _by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows grouped by entry count, as row indices with 2-D arrays of their slots and weights."""
        order = np.argsort(self.lengths, kind="stable")
        groups = []
        for rows in np.split(order, run_starts(self.lengths[order]))[1:]:
            indices = self.offsets[rows, None] + np.arange(self.lengths[rows[0]])
            groups.append((rows, self.slots[indices], self.weights[indices]))
        return groups

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        dense = np.ascontiguousarray(dense)
        for rows, slots, weights in self._by_length:
            factors = weights.astype(dense.dtype)[:, None, :]
            # Skip the gather for fully populated rows, where it would copy all of ``dense``.
            is_full = (
                slots.shape[1] == len(dense) and (slots == np.arange(len(dense))).all()
            )
            chunk_size = max(
                _GATHER_BYTES // max(slots.shape[1] * dense[:1].nbytes, 1), 1
            )
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[rows[chunk]] = (
                    factors[chunk] @ (dense if is_full else gather(dense, slots[chunk]))
                )[:, 0]
        return product


class SplitRows:
    """A hybrid dense/sparse matrix for left or right multiplication by a few dense vectors, without sorting.

    Dense columns are handled by a single matrix product. The remaining entries are summed one vector at a time.
    """

    def __init__(self, rows: SparseRows, width: int):
        slots = rows.slots.astype(np.intp)
        is_dense = np.bincount(slots, minlength=width) > _DENSITY_THRESHOLD * len(rows)
        self._width = width
        self._columns = np.flatnonzero(is_dense)
        # Map all sparse columns to a trailing scratch column, which is dropped below.
        column_indices = gather(
            np.where(is_dense, is_dense.cumsum() - 1, len(self._columns)), slots
        )
        dense = np.zeros((len(self._columns) + 1, len(rows)))
        dense.reshape(-1)[column_indices * len(rows) + rows.owners] = rows.weights
        sparse_idx = np.flatnonzero(column_indices == len(self._columns))
        self._dense = dense[:-1]
        self._owners, self._slots, self._weights = (
            gather(x, sparse_idx) for x in (rows.owners, slots, rows.weights)
        )

    def __matmul__(self, factors: np.ndarray) -> np.ndarray:
        product = factors[self._columns].T @ self._dense
        for sums, factor in zip(product, factors.T):
            sums += np.bincount(
                self._owners, gather(factor, self._slots) * self._weights, len(sums)
            )
        return product.T

    def weighted_sums(self, factors: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by ``factors``, giving one weighted sum of rows per column of ``factors``."""
        product = np.empty((factors.shape[1], self._width))
        for sums, factor in zip(product, factors.T):
            sums[:] = np.bincount(
                self._slots, gather(factor, self._owners) * self._weights, self._width
            )
        product[:, self._columns] = (self._dense @ factors).T
        return product.T
