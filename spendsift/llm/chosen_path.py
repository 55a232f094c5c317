"""Candidate generation for set similarity joins with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Every set starts at the root of every tree. A node samples MinHash signature positions by hashing its own path, and
routes each of its sets to one child per position, keyed by the MinHash token at that position. Two sets with
Jaccard similarity J take the same branch with probability J. A node samples ``1 / threshold`` positions on average,
so a pair at the threshold keeps about one shared path, while less similar pairs are pruned as depth increases.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from spendsift.llm.ragged import RaggedArray
from spendsift.llm.words import mix_bits
from spendsift.workspace import Store

SIGNATURE_TOKENS = 192
SIGNATURE_TYPE = "struct<tokens binary, bits int>"

_TOKEN_TYPE = np.dtype("<u2")
_LEVELS_PER_SHUFFLE = 3
_DRAWS = 2**20
_SKETCH_BITS = 32


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that two sets with similarity ``threshold`` share a leaf with probability ``recall``.

    A node is a leaf if it has at most ``leaf_size`` sets, is at ``depth``, or is dense (splitting would replicate
    its sets rather than separate them). The recall guarantee holds even if every leaf is at the maximum depth.
    """

    threshold: float
    recall: float = 0.9999
    leaf_size: int = 16
    depth: int = 9
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.leaf_size >= 2
            and self.depth >= 1
        ):
            raise ValueError(
                "Needs a threshold from 0.5 to 1, a recall below 1, leaves of 2 or more, and a depth."
            )

    def tree_count(self) -> int:
        """Return the minimum number of trees for the target recall, accounting for their shared signatures."""
        size = SIGNATURE_TOKENS
        similarity = self.threshold
        match_counts = np.arange(size + 1)
        binomial_coeffs = np.array(
            [math.comb(size, count) for count in range(size + 1)], float
        )
        pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (size - match_counts)
        )
        min_branches, extra_branch_prob = divmod(1 / similarity, 1)
        survival_prob = np.ones(size + 1)
        for _ in range(self.depth):
            miss_prob = 1 - match_counts / size * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return next(
            n
            for n in itertools.count(1)
            if pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def signatures(self, sets: RaggedArray) -> pa.Array:
        """Compute each set's MinHash signature: 16 bits per permutation, plus a 1-bit sketch of the first few."""
        seeds = mix_bits(
            np.arange(SIGNATURE_TOKENS, dtype=np.uint64)
            + mix_bits(np.array([self.seed], np.uint64))
        )
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        elements = (sets.values >> 32).astype(np.uint32)
        tokens = np.zeros((len(sets), SIGNATURE_TOKENS), _TOKEN_TYPE)
        permuted = np.empty_like(elements)
        for position, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            tokens[non_empty, position] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        bits = np.packbits(tokens[:, :_SKETCH_BITS] & 1, axis=1).view(np.int32).ravel()
        packed = pa.array([row.tobytes() for row in tokens], pa.binary())
        return pa.StructArray.from_arrays([packed, bits], ["tokens", "bits"])

    def leaves(self, signatures: DataFrame, store: Store) -> DataFrame:
        """Return ``node``, ``set_id`` and ``pivot`` (the node's minimum id) for all leaves with more than one set.

        ``signatures`` must have ``set_id`` and ``signature``. Node sizes are computed by partial aggregation, so a
        node's members are never collected.
        """
        signatures = signatures.select("set_id", "signature.*")
        roots = array(
            *(xxhash64(lit(tree), lit(self.seed)) for tree in range(self.tree_count()))
        )
        frontier = signatures.withColumn("nodes", roots)
        leaves = []
        for start_depth in range(0, self.depth, _LEVELS_PER_SHUFFLE):
            levels = min(_LEVELS_PER_SHUFFLE, self.depth - start_depth)
            expanded = frontier.select(
                "set_id", "tokens", "bits", explode("nodes").alias("node")
            )
            for _ in range(levels):
                expanded = self._branch(expanded)
            node_sizes = expanded.groupBy("node").agg(
                F.count("*").alias("size"), F.min("set_id").alias("pivot")
            )
            members = store(
                expanded.drop("tokens").join(
                    store(node_sizes.where(col("size") > 1)), "node"
                )
            )
            if (
                start_depth + levels == self.depth
                or (nodes_to_split := store(self._to_branch(members))).count() == 0
            ):
                leaves.append(members)
                break
            members = store(members.join(nodes_to_split, "node", "left"))
            leaves.append(members.where(col("similarity").isNull()).drop("similarity"))
            # A set is in at most a few hundred nodes, so collect them and join its signature only once.
            non_leaf = members.where(col("similarity").isNotNull())
            frontier = (
                non_leaf.groupBy("set_id")
                .agg(collect_list("node").alias("nodes"))
                .join(signatures, "set_id")
            )
        return reduce(DataFrame.unionByName, leaves).select("node", "set_id", "pivot")

    def _to_branch(self, members: DataFrame) -> DataFrame:
        """Return the nodes to split (large but not dense), with the mean ``similarity`` of their sets.

        Each sketch bit is mapped to -1 or +1. Its squared mean estimates how often two of the node's sets share the
        token at that position, without generating pairs. At ``threshold**2`` and above, the sets that stay together
        offset the ``1 / threshold`` fan-out, so a node's largest children hold as many rows as the node itself.
        """
        mean_signs = [
            2 * avg(getbit("bits", lit(position))) - 1
            for position in range(_SKETCH_BITS)
        ]
        similarity = (
            sum(mean_sign**2 for mean_sign in mean_signs) / _SKETCH_BITS
        ).alias("similarity")
        large_nodes = (
            members.where(col("size") > self.leaf_size).groupBy("node").agg(similarity)
        )
        return large_nodes.where(col("similarity") < self.threshold**2)

    def _branch(self, members: DataFrame) -> DataFrame:
        """Route each set to the child nodes keyed by its tokens at the sampled signature positions."""
        uniform_sample = pmod(xxhash64("node"), lit(_DRAWS)) / _DRAWS
        branches = sequence(
            lit(1), floor(uniform_sample + 1 / self.threshold).cast("int")
        )
        position = pmod(xxhash64("node", "branch"), lit(SIGNATURE_TOKENS)).cast("int")
        token = substring(
            "tokens", position * _TOKEN_TYPE.itemsize + 1, _TOKEN_TYPE.itemsize
        )
        branched = members.withColumn("branch", explode(branches))
        return branched.withColumn("node", xxhash64("node", "branch", token)).drop(
            "branch"
        )
