"""Class-weighted random forests, trained in a single Spark job.

Trees are independent, so rows are partitioned by tree group and one task trains each group. Each group gets its own
random sample of up to roughly ``sample_rows`` labelled rows, from which each tree draws a bootstrap sample.
Spark ML's forest densifies each row to thousands of features; here the cost scales with the dozen or so non-zero
features per row, and split thresholds are exact. Depth is capped at ``MAX_DEPTH``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, explode, lit, sequence

from spendsift.functions.numbers import uniform_draw
from spendsift.linalg.frames import to_list_array
from spendsift.linalg.sharded import LabelledVectors
from spendsift.linalg.sparse import SparseRows, gather, run_starts
from spendsift.models.row_sets import LevelOrderTree, encode_splits, build_split_bitsets
from spendsift.models.trees import Nodes, TreeGrower, draw_distinct, to_float32
from spendsift.tasks import MAX_BROADCAST_BYTES, distribute_package
from spendsift.workspace import cached

MAX_DEPTH = 30
UNLIMITED_DEPTH = 0

_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}
_TREES_PER_GROUP = 25
_NODE_SCHEMA = (
    "tree long, node long, slot long, threshold double, child long, counts array<int>"
)

# Limit the trees traversed together and the cells per dense batch so that both fit in the CPU cache.
_TREES_PER_CHUNK = 200
_DENSE_CELLS = 2**20

# Number of levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_PASS = 4

# Use bitset traversal for large batches when all trees are small, otherwise per-row traversal. The votes are identical.
_MIN_SET_ROWS, _MAX_SET_ROWS = 1_000, 10_000
_MAX_SET_NODES = 8_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``features_per_split`` is 'sqrt' or 'log2' of the feature count.

    ``sample_rows`` limits the labelled rows used to fit each tree, which bounds task memory and model size.
    """

    trees: int = 300
    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    features_per_split: str = "sqrt"
    sample_rows: int = 250_000

    def __post_init__(self) -> None:
        sizes = self.trees, self.min_leaf, self.depth, self.sample_rows
        if min(sizes) < 1 or self.features_per_split not in _FEATURES_PER_SPLIT:
            raise ValueError(
                f"Expected positive sizes and 'sqrt' or 'log2' features per split: {self}"
            )

    @property
    def depth(self) -> int:
        """The effective maximum tree depth, capped at ``MAX_DEPTH``."""
        return min(self.max_depth or MAX_DEPTH, MAX_DEPTH)


@dataclass(frozen=True)
class ForestModel:
    """Fitted forests, stored as flat node arrays in the ``Nodes`` layout plus each tree's root index.

    Each candidate is a contiguous range of trees truncated at a depth: ``(first tree, tree count, depth)``.
    """

    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    counts: np.ndarray
    class_weights: np.ndarray
    members: list[tuple[int, int, int]]

    def predict(self, vectors: SparseRows) -> np.ndarray:
        """Return the class with the highest mean leaf probability for each row and candidate."""
        if (
            len(vectors) >= _MIN_SET_ROWS
            and np.diff(self.roots, append=len(self.slot)).max() <= _MAX_SET_NODES
        ):
            step = math.ceil(len(vectors) / math.ceil(len(vectors) / _MAX_SET_ROWS))
            batches = (
                vectors.within(slice(start, start + step))
                for start in range(0, len(vectors), step)
            )
            return np.vstack(
                [self._votes_of_sets(batch).argmax(axis=2).T for batch in batches],
                dtype=np.int32,
            )
        width = int(max(self.slot.max(), vectors.slots.max(initial=0))) + 1
        predictions, step = np.zeros((len(vectors), len(self.members)), np.int32), min(
            _DENSE_CELLS // width + 1, 256
        )
        for rows in (
            slice(start, start + step) for start in range(0, len(vectors), step)
        ):
            batch = vectors.within(rows)
            batch = SparseRows(batch.offsets, batch.slots, to_float32(batch.weights))
            dense_by_slot = np.zeros((width, len(batch)), np.float32)
            dense_by_slot[batch.slots, batch.owners] = batch.weights
            predictions[rows] = self._votes(batch, dense_by_slot).argmax(axis=2).T
        return predictions

    @cached_property
    def _class_shares(self) -> np.ndarray:
        weighted_counts = np.multiply(self.counts, self.class_weights, dtype=np.float32)
        return weighted_counts / weighted_counts.sum(axis=1, keepdims=True)

    @cached_property
    def _runs(self) -> list[tuple[range, _ZeroPaths, dict[int, list[int]]]]:
        """Chunks of trees shared by the same candidates, as ``(tree range, zero paths, candidates by depth)``."""
        bounds = {
            bound
            for first, n_trees, _ in self.members
            for bound in (first, first + n_trees)
        }
        chunks = []
        for start, end in pairwise(
            sorted(bounds.union(range(0, len(self.roots), _TREES_PER_CHUNK)))
        ):
            depths = {
                i: depth
                for i, (first, size, depth) in enumerate(self.members)
                if 0 <= start - first < size
            }
            by_depth = {
                depth: [i for i in depths if depths[i] == depth]
                for depth in depths.values()
            }
            chunks.append(
                (range(start, end), self._zero_paths(self.roots[start:end]), by_depth)
            )
        return chunks

    @cached_property
    def _levelled(self) -> tuple[np.ndarray, list[LevelOrderTree]]:
        """The forest's sorted distinct splits, and level-order trees that reference them by index."""
        is_leaf = self.child == np.arange(len(self.child))
        split_ids = np.zeros(len(self.child), np.intp)
        encoded = encode_splits(self.slot[~is_leaf], self.threshold[~is_leaf])
        splits, split_ids[~is_leaf] = np.unique(encoded, return_inverse=True)
        return splits, list(
            map(
                LevelOrderTree.of,
                np.split(is_leaf, self.roots[1:]),
                np.split(split_ids, self.roots[1:]),
            )
        )

    def _votes_of_sets(self, vectors: SparseRows) -> np.ndarray:
        """Compute the same result as :meth:`_votes`, using bitsets to traverse each tree with all rows at once."""
        splits, trees = self._levelled
        bitsets = build_split_bitsets(
            splits,
            SparseRows(vectors.offsets, vectors.slots, to_float32(vectors.weights)),
        )
        votes = np.zeros((len(self.members), len(vectors), len(self.class_weights)))
        for tree_ids, _, by_depth in self._runs:
            sums = {depth: np.zeros(votes.shape[1:]) for depth in by_depth}
            for tree_id in tree_ids:
                node_bitsets = trees[tree_id].descend(*bitsets)
                probs = self._class_shares[self.roots[tree_id] :]
                for depth in by_depth:
                    sums[depth] += gather(
                        probs, trees[tree_id].reached(node_bitsets, depth, len(vectors))
                    )
            for depth, candidates in by_depth.items():
                votes[candidates] += sums[depth]
        return votes

    def _votes(self, vectors: SparseRows, dense_by_slot: np.ndarray) -> np.ndarray:
        """Sum leaf probabilities by candidate, row and class. Trees shared by candidates are traversed only once."""
        votes = np.zeros((len(self.members), len(vectors), len(self.class_weights)))
        for _, paths, by_depth in self._runs:
            for depth, nodes in self._descend(
                paths, paths.exits(vectors), dense_by_slot, set(by_depth)
            ):
                votes[by_depth[depth]] += gather(self._class_shares, nodes).sum(
                    axis=0, dtype=float
                )
        return votes

    def _descend(
        self,
        paths: _ZeroPaths,
        exit_levels: np.ndarray,
        dense_by_slot: np.ndarray,
        depths: set[int],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of ``depths`` with the nodes reached, by tree and row. Only traverse rows off the zero path."""
        n_rows = dense_by_slot.shape[1]
        reached = np.zeros(exit_levels.shape, np.int64)
        active = nodes = np.zeros(0, np.int64)
        for start, end in pairwise(
            sorted(depths.union(range(0, max(depths, default=0), _LEVELS_PER_PASS)))
        ):
            exiting = np.flatnonzero((exit_levels >= start) & (exit_levels < end))
            active = np.append(active, exiting)
            nodes = np.append(nodes, gather(paths.nodes[start], exiting // n_rows))
            rows = active - active // n_rows * n_rows
            for _ in range(start, end):
                nodes = self._step(
                    nodes,
                    gather(
                        dense_by_slot.ravel(), gather(self.slot, nodes) * n_rows + rows
                    ),
                )
            reached.ravel()[active] = nodes
            internal = np.flatnonzero(gather(self.child, nodes) != nodes)
            active = gather(active, internal)
            nodes = gather(nodes, internal)
            if end in depths:
                yield end, np.where(
                    exit_levels < end, reached, paths.nodes[end][:, None]
                )

    def _step(self, nodes: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        return gather(self.child, nodes) + (values > gather(self.threshold, nodes))

    def _zero_paths(self, roots: np.ndarray) -> _ZeroPaths:
        nodes = np.array(list(accumulate([0.0] * MAX_DEPTH, self._step, initial=roots)))
        positions = np.flatnonzero(nodes[1:] != nodes[:-1])
        positions = positions[
            np.argsort(self.slot[nodes.ravel()[positions]], kind="stable")
        ]
        split_nodes = nodes.ravel()[positions]
        columns, lengths = np.unique(self.slot[split_nodes], return_counts=True)
        return _ZeroPaths(
            nodes,
            columns,
            SparseRows.of_lengths(lengths, positions, self.threshold[split_nodes]),
        )


class _ZeroPaths(NamedTuple):
    """Decision paths of an all-zero row, as ``nodes`` by level and tree. Sparse rows mostly follow these paths.

    For each slot in ``columns``, ``forks`` holds the positions in ``nodes`` that split on it and their thresholds.
    """

    nodes: np.ndarray
    columns: np.ndarray
    forks: SparseRows

    def exits(self, vectors: SparseRows) -> np.ndarray:
        """Return the level where each row leaves the zero path, by tree and row, or ``MAX_DEPTH`` if it never does."""
        features = vectors.on_columns(self.columns)
        splits = self.forks.take(features.slots)
        diverging = np.flatnonzero(
            (features.weights.repeat(splits.lengths) > splits.weights)
            != (splits.weights < 0)
        )
        levels, trees = np.divmod(gather(splits.slots, diverging), self.nodes.shape[1])
        rows = gather(features.owners.repeat(splits.lengths), diverging)
        exit_levels = np.full((self.nodes.shape[1], len(vectors)), MAX_DEPTH, np.int8)
        np.minimum.at(
            exit_levels.ravel(), trees * len(vectors) + rows, levels.astype(np.int8)
        )
        return exit_levels


class _TreePoolConfig(NamedTuple):
    """Hyperparameters that affect split selection. Candidates with the same values share a pool of trees."""

    min_leaf: int
    features: int


def fit_forests(
    vectors: LabelledVectors, candidates: Sequence[ForestSettings]
) -> ForestModel:
    """Fit all candidates on the same samples. Candidates that differ only in tree count or depth share trees."""
    if len({settings.sample_rows for settings in candidates}) > 1:
        raise ValueError("Forests that are grown together must agree on sample_rows.")

    def get_pool_config(settings: ForestSettings) -> _TreePoolConfig:
        max_features = int(
            _FEATURES_PER_SPLIT[settings.features_per_split](len(vectors.columns))
        )
        return _TreePoolConfig(settings.min_leaf, max(max_features, 1))

    pools = {
        get_pool_config(settings): settings.trees
        for settings in sorted(candidates, key=lambda c: c.trees)
    }
    class_sizes = np.array(list(vectors.class_sizes.values()))
    class_weights = class_sizes.sum() / (len(class_sizes) * class_sizes)
    samples_df = _sample_rows_by_group(
        vectors,
        math.ceil(max(pools.values()) / _TREES_PER_GROUP),
        candidates[0].sample_rows,
    )
    nodes = _collect_nodes(
        _grow_forests(
            samples_df, vectors, pools, class_weights, max(c.depth for c in candidates)
        )
    )

    roots = run_starts(nodes["tree"].to_numpy())
    if len(roots) < sum(pools.values()):
        raise ValueError("Some trees drew no rows at all; raise sample_rows.")
    child = nodes["child"].to_numpy() + roots[nodes["tree"].to_numpy()]
    counts = (
        nodes["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), len(class_sizes))
    )
    pool_offsets = dict(zip(pools, accumulate(pools.values(), initial=0)))
    members = [
        (pool_offsets[get_pool_config(settings)], settings.trees, settings.depth)
        for settings in candidates
    ]
    splits = nodes["slot"].to_numpy(), nodes["threshold"].to_numpy()
    return ForestModel(
        roots,
        *splits,
        child,
        counts.astype(np.min_scalar_type(counts.max())),
        class_weights,
        members,
    )


def _sample_rows_by_group(
    vectors: LabelledVectors, n_groups: int, sample_rows: int
) -> DataFrame:
    """Sample rows for each tree group and partition by ``group``. A row appears once per group that samples it."""
    fraction = sample_rows / sum(vectors.class_sizes.values())

    def draw(group: Column) -> Column:
        return uniform_draw(vectors.seed, "forest", group, "row_id")

    # Spark pushes this filter down to the scan, which skips feature extraction for rows that no group samples.
    filtered_df = vectors.rows.where(
        array_min(array(*(draw(lit(i)) for i in range(n_groups)))) < fraction
    )
    exploded_df = filtered_df.withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1)))
    )
    samples_df = exploded_df.where(draw(col("group")) < fraction)
    return samples_df.select(
        "group", "row_id", "class_code", "entries"
    ).repartitionById(n_groups, "group")


def _grow_forests(
    samples_df: DataFrame,
    vectors: LabelledVectors,
    pools: dict[_TreePoolConfig, int],
    class_weights: np.ndarray,
    depth: int,
) -> DataFrame:
    """Train all trees and return their nodes. Each is seeded by its index in its pool, independently of other trees."""
    classes = list(vectors.class_sizes)
    columns = vectors.columns
    seed = vectors.seed

    def grow_trees(sample: pa.Table) -> pa.Table:
        sample, group, trees = sample.sort_by("row_id"), sample["group"][0].as_py(), []
        rows = SparseRows.from_arrow(sample["entries"])
        labels = np.searchsorted(classes, sample["class_code"])
        grower = TreeGrower(
            rows.on_columns(columns), labels, class_weights, len(columns)
        )
        for (config, n_trees), pool_offset in zip(
            pools.items(), accumulate(pools.values(), initial=0)
        ):
            for tree_idx in range(
                group * _TREES_PER_GROUP, min((group + 1) * _TREES_PER_GROUP, n_trees)
            ):
                rng = np.random.default_rng([seed, tree_idx])
                sample_counts = np.bincount(
                    rng.integers(len(rows), size=len(rows)), minlength=len(rows)
                ).astype(float)
                sample_features = partial(
                    draw_distinct, rng, len(columns), config.features
                )
                *fields, counts = grower.grow(
                    sample_counts, sample_features, depth, config.min_leaf
                )
                id_columns = np.full(len(counts), pool_offset + tree_idx), np.arange(
                    len(counts)
                )
                arrays = [*id_columns, *fields, to_list_array(counts.astype(np.int32))]
                trees.append(pa.table(arrays, ["tree", "node", *Nodes._fields]))
        return pa.concat_tables(trees).combine_chunks()

    distribute_package(samples_df.sparkSession)
    return samples_df.groupBy("group").applyInArrow(grow_trees, _NODE_SCHEMA)


def _collect_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect and sort the nodes after checking that the model is small enough to broadcast for scoring."""
    with cached(nodes_df):
        size = nodes_df.agg(F.sum(4 * F.size("counts") + 24)).first()[0] or 0
        if size > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"The forest takes {size:,} bytes; use fewer trees, candidates or sample_rows."
            )
        return nodes_df.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
