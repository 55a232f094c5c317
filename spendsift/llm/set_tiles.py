"""Exact Jaccard comparisons within candidate pools, in bounded-size tiles to avoid materializing a row per pair."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spendsift.llm.ragged import RaggedArray
from spendsift.llm.words import distinct_with_inverse
from spendsift.workspace import Store

BLOCK_SETS = 128
BLOCK_ELEMENTS = 2**19

_MATRIX_CELLS = 2**22


def find_verified_links(
    pools_df: DataFrame,
    sets_df: DataFrame,
    threshold: float,
    store: Store,
    first_block_probes: bool = False,
) -> DataFrame:
    """Return links between components connected by sets with a Jaccard similarity of at least ``threshold``.

    ``pools_df`` has columns ``pool``, ``set_id``, ``component`` and ``probing``. ``sets_df`` has columns
    ``set_id``, ``size`` and ``elements``. Each probe set (``probing`` is true) is compared with every set in its pool.

    Each pool is partitioned into blocks, and each tile pairs one block of probe sets with one block of all sets.
    A tile emits only the links needed to preserve connectivity between its components. With ``first_block_probes``,
    the sets in one pseudorandom block per pool also act as probes, without adding any tiles.
    """
    members_df = pools_df.join(sets_df.select("set_id", "size"), "set_id")
    grid_sizes_df = members_df.groupBy("pool").agg(
        _block_count(col("probing")).alias("rows"),
        _block_count(lit(True)).alias("columns"),
    )
    num_rows = col("rows")
    num_cols = col("columns")
    row_index = pmod(xxhash64("set_id", "pool"), num_rows)
    col_index = pmod(xxhash64("set_id"), num_cols)
    col_tile_ids = sequence(col_index, num_rows * num_cols - 1, num_cols)
    row_tile_ids = sequence(row_index * num_cols, (row_index + 1) * num_cols - 1)
    is_probe = col("probing") | (lit(first_block_probes) & (col_index == 0))
    tile_ids = when(is_probe, array_union(col_tile_ids, row_tile_ids)).otherwise(
        col_tile_ids
    )
    tiled_df = (
        pools_df.join(store(grid_sizes_df.where(num_rows > 0)), "pool")
        .join(sets_df, "set_id")
        .select(
            "pool",
            explode(tile_ids).alias("tile"),
            "component",
            is_probe.alias("probing"),
            "elements",
        )
    )
    min_similarity = Fraction(threshold).limit_denominator(10_000)

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_similarity)

    return tiled_df.groupBy("pool", "tile").applyInArrow(
        link_tile, "component long, linked_to long"
    )


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for a pool's sets matching ``condition``, based on set and element counts."""
    total_elements = F.sum(when(condition, col("size")).otherwise(0))
    return ceil(
        greatest(
            count_if(condition) / BLOCK_SETS,
            least(total_elements / BLOCK_ELEMENTS, count_if(condition)),
        )
    )


def _link_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    sets = RaggedArray.of_lists(tile["elements"])
    probing = np.flatnonzero(tile["probing"].to_numpy())
    intersection_sizes = _intersection_sizes(sets, probing)
    union_sizes = sets.lengths[probing, None] + sets.lengths - intersection_sizes
    left, right = np.nonzero(
        intersection_sizes * min_similarity.denominator
        >= union_sizes * min_similarity.numerator
    )
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = components[
        _label_components(
            len(components), component_indices[probing[left]], component_indices[right]
        )
    ]
    return pa.table(
        {
            "component": components[roots != components],
            "linked_to": roots[roots != components],
        }
    )


def _intersection_sizes(sets: RaggedArray, probing: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each probe set with every other set using binary matrix products."""
    _, element_ids = distinct_with_inverse(sets.values)
    is_shared = np.bincount(element_ids) > 1
    col_indices = sets.with_values((np.cumsum(is_shared) - 1)[element_ids]).where(
        is_shared[element_ids]
    )
    row_indices = col_indices.owners
    num_cols = is_shared.sum()
    chunk_size = _MATRIX_CELLS // len(sets) + 1
    intersection_sizes = np.zeros((len(probing), len(sets)), np.int64)
    for start in range(0, num_cols, chunk_size):
        in_chunk = (col_indices.values >= start) & (
            col_indices.values < start + chunk_size
        )
        matrix = np.zeros((len(sets), min(chunk_size, num_cols - start)), np.float32)
        matrix[row_indices[in_chunk], col_indices.values[in_chunk] - start] = 1
        intersection_sizes += (matrix[probing] @ matrix.T).astype(np.int64)
    return intersection_sizes


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    labels = np.arange(count)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels
