"""Decision tree training on a sample of sparse rows, with cost that scales with the number of non-zero entries."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from spendsift.linalg.sparse import SparseRows, gather, spans

_NOT_SAMPLED = -1
_ROUNDING = 1e-12

# Features that are non-zero in more than this fraction of rows are indexed by row; the rest are scanned.
_MIN_DENSE_FRACTION = 1 / 16


class Nodes(NamedTuple):
    """Tree nodes in breadth-first order, with per-class sample counts.

    A row is routed to ``child`` if its value for feature ``slot`` is at most ``threshold``, and otherwise to
    ``child + 1``. A leaf points to itself and has an infinite threshold.
    """

    slot: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    counts: np.ndarray


class _Splits(NamedTuple):
    """Splits chosen for one tree level. The ``far_*`` fields describe the child that does not receive zero values."""

    node: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    far_counts: np.ndarray
    far_rows: np.ndarray
    far_sizes: np.ndarray


def to_float32(values: np.ndarray) -> np.ndarray:
    """Clip and cast values to float32, the precision used for split comparisons."""
    return values.clip(-np.finfo(np.float32).max, np.finfo(np.float32).max).astype(
        np.float32
    )


def draw_distinct(
    random: np.random.Generator, width: int, size: int, draws: int
) -> np.ndarray:
    """Sample ``draws`` rows of ``size`` distinct feature indices each.

    Rows with duplicates are resampled, so ``size`` must be small.
    """
    samples = np.empty((draws, size), np.int64)
    pending = np.arange(draws)
    while len(pending):
        samples[pending] = batch = np.sort(
            random.integers(width, size=(len(pending), size))
        )
        pending = pending[(batch[:, 1:] == batch[:, :-1]).any(axis=1)]
    return samples


class TreeGrower:
    """Grows trees from a sample whose entries are sorted once by feature, sign and descending magnitude.

    The entries that a threshold separates from zero form a prefix of one (feature, sign) group, called a *side*,
    so cumulative class counts give the gain for every possible threshold.
    """

    def __init__(
        self,
        vectors: SparseRows,
        labels: np.ndarray,
        class_weights: np.ndarray,
        width: int,
    ):
        vectors = vectors.keeping(to_float32(vectors.weights) != 0)
        self._labels = labels
        self._class_weights = class_weights
        values = to_float32(vectors.weights)
        sides = 2 * vectors.slots.astype(np.int64) + (values < 0)
        # Positive floats sort in the same order as their bit patterns.
        order = np.argsort((sides << 32) - abs(values).view(np.int32))
        self._rows = vectors.owners[order]
        self._sides = sides[order]
        self._values = values[order]
        sizes = np.bincount(vectors.slots, minlength=width)
        self._is_well_filled = sizes > _MIN_DENSE_FRACTION * len(labels)
        self._slot_starts, self._sparse_sizes = (
            np.cumsum(sizes) - sizes,
            sizes * ~self._is_well_filled,
        )
        self._place_by_row = {
            slot: np.full(len(labels), -1, np.int32)
            for slot in np.flatnonzero(self._is_well_filled)
        }
        for slot, position_by_row in self._place_by_row.items():
            positions = self._slot_starts[slot] + np.arange(sizes[slot])
            position_by_row[self._rows[positions]] = positions

    def grow(
        self,
        weights: np.ndarray,
        sampler: Callable[[int], np.ndarray],
        max_depth: int,
        min_leaf: int,
    ) -> Nodes:
        """Grow one tree, where ``weights`` is the number of times each row was sampled.

        ``sampler(n)`` returns a row of candidate feature indices for each of ``n`` nodes. Each impure node picks
        the split among its candidates that most reduces class-weighted Gini impurity while leaving at least
        ``min_leaf`` rows in both children. A node with no such split becomes a leaf.
        """
        counts = np.bincount(self._labels, weights, len(self._class_weights))[None]
        levels = []
        num_nodes = 0
        # Rows are tagged by node. The child that receives zeros inherits the parent's tag, so most rows need no update.
        row_tags = np.where(weights > 0, 0, _NOT_SAMPLED).astype(np.int32)
        tags = np.zeros(1, np.int32)
        while len(counts):
            node_ids = np.arange(num_nodes, num_nodes := num_nodes + len(counts))
            levels.append(
                level := Nodes(
                    np.zeros_like(node_ids),
                    np.full(len(node_ids), np.inf),
                    node_ids,
                    counts,
                )
            )
            nodes = np.flatnonzero(
                ((counts > 0).sum(axis=1) > 1) & (counts.sum(axis=1) >= 2 * min_leaf)
            )
            if len(levels) > max_depth or not len(nodes):
                break
            candidate_entries = self._tried_entries(
                row_tags, tags[nodes], sampler(len(nodes))
            )
            splits = self._best_splits(
                *candidate_entries, weights, counts[nodes], min_leaf
            )

            parents = nodes[splits.node]
            left = 2 * np.arange(len(splits.node))
            level.slot[parents], level.threshold[parents] = (
                splits.slot,
                splits.threshold,
            )
            level.child[parents] = num_nodes + left
            near = left + (splits.threshold < 0)
            far = left + (splits.threshold > 0)
            counts = counts[parents].repeat(2, axis=0)
            tags = tags[parents].repeat(2)
            counts[near] -= splits.far_counts
            counts[far], tags[far] = splits.far_counts, num_nodes + far
            row_tags[splits.far_rows] = tags[far].repeat(splits.far_sizes)
        return Nodes(*map(np.concatenate, zip(*levels)))

    def _tried_entries(
        self, row_tags: np.ndarray, tags: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the node index and position of each entry in a node's sampled features, sorted in that order."""
        sizes = gather(self._sparse_sizes, features)
        positions = spans(gather(self._slot_starts, features).ravel(), sizes.ravel())
        node_sizes = sizes.sum(axis=1)
        matches = np.flatnonzero(
            gather(row_tags, gather(self._rows, positions)) == tags.repeat(node_sizes)
        )
        packed_keys = [
            np.searchsorted(np.cumsum(node_sizes), matches, side="right") << 32
            | positions[matches]
        ]
        for node, column in zip(*np.nonzero(gather(self._is_well_filled, features))):
            positions = self._place_by_row[features[node, column]].compress(
                row_tags == tags[node]
            )
            packed_keys.append(node << 32 | positions.compress(positions >= 0))
        sorted_keys = np.sort(np.concatenate(packed_keys))
        return sorted_keys >> 32, sorted_keys & 2**32 - 1

    def _best_splits(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        min_leaf: int,
    ) -> _Splits:
        rows, sides, values = (
            gather(column, positions)
            for column in (self._rows, self._sides, self._values)
        )
        is_side_start = _run_start_mask(nodes) | _run_start_mask(sides)
        is_run_start = is_side_start | _run_start_mask(values)
        offsets = np.flatnonzero(is_run_start)
        classes = counts.shape[1]

        # Each run of equal values is a candidate split: entries from the side's start to the run's end go to the
        # far child.
        bins = np.cumsum(is_run_start) * classes + gather(self._labels, rows)
        running = (
            np.bincount(bins, gather(weights, rows), (len(offsets) + 1) * classes)
            .reshape(-1, classes)
            .cumsum(0)
        )
        side_first_run = np.maximum.accumulate(
            np.arange(len(offsets)) * is_side_start[offsets]
        )
        node = nodes[offsets]
        far_counts = running[1:] - gather(running, side_first_run)
        near_counts = gather(counts, node) - far_counts
        parent_purity = self._purity(counts)[node]
        gain = self._purity(far_counts) + self._purity(near_counts) - parent_purity
        min_child_size = np.minimum(
            far_counts @ np.ones(classes), near_counts @ np.ones(classes)
        )

        # Compare gains in single precision so that rounding error cannot break ties between equal splits.
        gain = np.where(
            (gain > _ROUNDING * parent_purity) & (min_child_size >= min_leaf), gain, 0
        ).astype(np.float32)
        max_gain = np.zeros(len(counts), np.float32)
        np.maximum.at(max_gain, node, gain)
        top_candidates = np.flatnonzero((gain > 0) & (gain == gather(max_gain, node)))
        best = top_candidates[_run_start_mask(node[top_candidates])]
        starts = offsets[side_first_run[best]]
        ends = np.append(offsets[1:], len(rows))[best]
        next_value = np.where(
            np.append(is_side_start, True)[ends], 0, values.take(ends, mode="clip")
        )
        threshold = (values[ends - 1].astype(float) + next_value) / 2
        far_rows = rows[spans(starts, ends - starts)]
        return _Splits(
            node[best],
            sides[starts] // 2,
            threshold,
            far_counts[best],
            far_rows,
            ends - starts,
        )

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's total weight minus its weighted Gini impurity."""
        return (
            counts**2
            @ self._class_weights**2
            / np.maximum(counts @ self._class_weights, np.finfo(float).tiny)
        )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
