"""Batch decision tree traversal using bitsets with one bit per row.

Each node processes 64 rows per machine word, which is much cheaper than per-row traversal for small trees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spendsift.linalg.sparse import SparseRows, gather

_ALL_BITS = np.uint64(2**64 - 1)


def encode_splits(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode ``(slot, value)`` pairs as complex numbers, which sort by slot and then by value."""
    return slots + 1j * values.astype(float)


def build_split_bitsets(
    splits: np.ndarray, vectors: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitsets of the rows above each threshold, and each split's bitset index. ``splits`` must be ascending."""
    entries = encode_splits(vectors.slots, vectors.weights)
    order = np.argsort(entries)
    is_negative = splits.imag < 0
    # Entries that branch differently from zero lie between the threshold's insertion point and a boundary of its slot.
    cutoffs = np.searchsorted(entries[order], splits, side="right")
    slot_bounds = np.searchsorted(vectors.slots[order], splits.real + ~is_negative)
    is_new = np.diff([cutoffs, slot_bounds, is_negative], prepend=-1).any(axis=0)
    offsets, (cutoffs, slot_bounds) = np.unique(
        [cutoffs[is_new], slot_bounds[is_new]], return_inverse=True
    )

    prefix_xor = np.zeros((len(offsets) + 1, len(vectors) // 64 + 1), "<u8")
    rows = vectors.owners[order]
    word_idx = (
        np.searchsorted(offsets, np.arange(len(rows)), side="right")
        * prefix_xor.shape[1]
        + rows // 64
    )
    np.bitwise_xor.at(
        prefix_xor.ravel(), word_idx, np.uint64(1) << (rows % 64).astype(np.uint64)
    )
    for previous, current in zip(prefix_xor, prefix_xor[1:]):
        current ^= previous
    bitsets = gather(prefix_xor, cutoffs)
    bitsets ^= gather(prefix_xor, slot_bounds)
    bitsets[is_negative[is_new]] ^= _ALL_BITS
    return bitsets, np.cumsum(is_new) - 1


class LevelOrderTree(NamedTuple):
    """A tree's internal nodes and their splits, grouped by level, and the depth of each node."""

    forks: list[tuple[np.ndarray, np.ndarray]]
    depths: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def of(cls, is_leaf: np.ndarray, split_ids: np.ndarray) -> LevelOrderTree:
        """Build a tree from node arrays in the ``Nodes`` layout."""
        levels = []
        start = 0
        end = 1
        depths = np.zeros(len(is_leaf), np.int8)
        while len(internal := start + np.flatnonzero(~is_leaf[start:end])):
            levels.append((internal, split_ids[internal]))
            start, end = end, end + 2 * len(internal)
            depths[start:end] = len(levels)
        return cls(levels, depths, is_leaf)

    def descend(self, bitsets: np.ndarray, split_to_bitset: np.ndarray) -> np.ndarray:
        """Return the bitset of rows that visit each node, given the output of :func:`build_split_bitsets`."""
        node_bitsets = np.empty((len(self.depths), bitsets.shape[1]), bitsets.dtype)
        offset = 1
        node_bitsets[0] = _ALL_BITS
        for nodes, split_ids in self.forks:
            parents, children = (
                gather(node_bitsets, nodes),
                node_bitsets[offset : (offset := offset + 2 * len(nodes))],
            )
            children[1::2] = right_children = parents & gather(
                bitsets, split_to_bitset[split_ids]
            )
            np.bitwise_xor(parents, right_children, out=children[::2])
        return node_bitsets

    def reached(self, node_bitsets: np.ndarray, depth: int, n_rows: int) -> np.ndarray:
        """Return each row's leaf in the tree truncated at ``depth``, decoding the leaf index from bit planes."""
        leaves = np.flatnonzero(
            (self.depths == depth) | (self.is_leaf & (self.depths < depth))
        )
        bitsets = gather(node_bitsets, leaves)
        planes = np.empty(
            ((len(leaves) - 1).bit_length(), node_bitsets.shape[1]), node_bitsets.dtype
        )
        for plane in planes:
            bitsets, odd_bitsets = bitsets[::2], bitsets[1::2]
            np.bitwise_or.reduce(odd_bitsets, out=plane)
            bitsets[: len(odd_bitsets)] |= odd_bitsets
        bits = np.unpackbits(
            planes.view(np.uint8), axis=1, count=n_rows, bitorder="little"
        ).astype(np.float32)
        return gather(
            leaves,
            ((1 << np.arange(len(bits))).astype(np.float32) @ bits).astype(np.intp),
        )
