"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies one block by one shard,
tile by tile, and keeps the top k per query. These partial results are merged by tree aggregation, so no task sees
more than ``fan_in`` lists per query. Nothing is broadcast or collected, and only top-k pairs are materialized.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from spendsift.llm.ragged import RaggedArray
from spendsift.tasks import distribute_package

BLOCK_COMPONENTS = 2**20

_TILE_SCORES = 2**20
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_LIST_SCHEMA = "query_id long, shard long, best array<struct<loss long, vec_id long>>"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A query never matches
    its own id, and ties are broken by the smaller id. Scores are exact, and clamped to the range of a long.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum vector.
    Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    spark = candidates.sparkSession
    num_blocks = _block_count(queries, block_components)
    num_shards = max(
        _block_count(candidates, block_components),
        spark.sparkContext.defaultParallelism // num_blocks,
    )
    query_blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    candidate_shards = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(block, shard.sort_by("vec_id"), k)

    distribute_package(spark)
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    top_k = cogrouped.applyInArrow(search_shard, _LIST_SCHEMA)
    while num_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        top_k = top_k.groupBy(
            "query_id", floor(col("shard") / fan_in).alias("shard")
        ).agg(merged)
        num_shards = math.ceil(num_shards / fan_in)
    ranked = top_k.select("query_id", posexplode("best").alias("place", "found"))
    rank = col("place") + 1
    score = -col("found.loss")
    return ranked.select(
        "query_id", rank.alias("rank"), "found.vec_id", score.alias("score")
    )


def _block_count(vectors: DataFrame, block_components: int) -> int:
    num_rows, width = vectors.agg(count("vector"), F.max(array_size("vector"))).first()
    return min(num_rows * (width or 1) // block_components, num_rows) + 1


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-partition the valid rows, replicating each once per partition of the other input."""
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    deduplicated = (
        vectors.where(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").cast("array<long>").alias("vector"))
    )
    return deduplicated.select(
        col("vec_id").cast("long").alias("vec_id"),
        "vector",
        pmod(xxhash64("vec_id"), lit(num_partitions)).alias(partition_col),
        explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in a shard sorted by id. Scores are negated so the best sort first."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_aligned_matrices(
        RaggedArray.of_lists(block["vector"]), RaggedArray.of_lists(shard["vector"])
    )
    k = min(k, len(candidate_ids))
    rows_per_tile = _TILE_SCORES // (len(candidate_ids) + 1) + 1
    indices, scores = np.zeros((2, len(block), k), np.int64)
    for start in range(0, len(block), rows_per_tile):
        rows = slice(start, start + rows_per_tile)
        tile = _as_scores(queries[rows] @ candidates.T)
        tile[query_ids[rows, None] == candidate_ids] = _NO_SCORE
        indices[rows], scores[rows] = _select_top_k(tile, k)
    has_score = scores != _NO_SCORE
    entries = pa.StructArray.from_arrays(
        [-scores[has_score], candidate_ids[indices[has_score]]], ["loss", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(has_score.sum(axis=1))).astype(np.int32), entries
    )
    return pa.table({"query_id": query_ids, "shard": block["shard"], "best": top_k})


def _to_aligned_matrices(*arrays: RaggedArray) -> list[np.ndarray]:
    """Zero-pad the arrays into matrices of equal width, using floats if products stay exact, else Python integers."""
    width = max(int(array.lengths.max(initial=0)) for array in arrays)
    score_bound = width * math.prod(
        np.abs(array.values.astype(float)).max(initial=0) for array in arrays
    )
    matrices = [
        np.zeros((len(array), width), float if score_bound < 2**52 else object)
        for array in arrays
    ]
    for matrix, array in zip(matrices, arrays):
        matrix[array.owners, array.positions] = array.values.astype(matrix.dtype)
    return matrices


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, -_MAX_SCORE, _MAX_SCORE)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _select_top_k(tile: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` indices and scores without a full sort, lowest index first on ties. Mutates ``tile``."""
    rows = np.arange(len(tile))
    indices, scores = np.zeros((2, len(tile), k), np.int64)
    for rank in range(k):
        indices[:, rank] = tile.argmax(axis=1)
        scores[:, rank] = tile[rows, indices[:, rank]]
        tile[rows, indices[:, rank]] = _NO_SCORE
    return indices, scores
