"""A distributed, labelled sparse matrix for iterative algorithms.

As in Spark ML's linear models, rows are packed into blocks and cached as an RDD, and each pass is a single
aggregation over the blocks. Blocks lost to an executor failure are recomputed from their lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, pmod

from spendsift.functions.numbers import seeded_hash
from spendsift.linalg.sparse import SparseRows, run_starts
from spendsift.operators.classes import count_classes
from spendsift.schemas import DEFAULT_SEED
from spendsift.tasks import (
    broadcasting,
    freeze_imports,
    map_batches,
    release_memory,
    serialized_size,
)
from spendsift.workspace import collect_bounded, run_concurrently

BLOCK_ROWS = 4_096
MAX_COLUMNS = 1_000_000

_MIN_BLOCKS_PER_TASK, _MAX_BLOCKS_PER_TASK = 2, 64
_SUM_PRECISION_BITS = 30
_CELLS_PER_CHUNK = 2**16
_BYTES_PER_REDUCER = 2**24

# The dtype of each array in a block. Arrays are transferred as raw bytes to avoid one Python object per element.
_BLOCK_ARRAYS = {
    "labels": "<i4",
    "held_out": "?",
    "offsets": "<i8",
    "slots": "<i4",
    "weights": "<f8",
}


@dataclass(frozen=True)
class Block:
    """Rows in pseudo-random order, each with a class code, hold-out flag and vector. Blocks are numbered from 0."""

    number: int
    labels: np.ndarray
    held_out: np.ndarray
    vectors: SparseRows | np.ndarray


@dataclass(frozen=True)
class LabelledVectors:
    """A DataFrame of ``row_id, class_code, entries``, with its classes and slots in ascending order.

    Models identify classes and slots by their zero-based indices in ``class_sizes`` and ``columns``.
    """

    rows: DataFrame
    class_sizes: Mapping[int, int]
    columns: np.ndarray
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if len(self.columns) > MAX_COLUMNS:
            raise ValueError(
                f"A model can have {MAX_COLUMNS:,} feature columns at most, not {len(self.columns):,}."
            )

    @classmethod
    def of(cls, df: DataFrame, seed: int = DEFAULT_SEED) -> LabelledVectors:
        """Create an instance by computing the class sizes and distinct slots from ``df``."""
        slots_df = df.select(explode_outer("entries.slot")).distinct()
        sizes, slot_rows = run_concurrently(
            df.sparkSession,
            lambda: count_classes(df, "class_code"),
            lambda: collect_bounded(slots_df, MAX_COLUMNS, "feature columns"),
        )
        return cls(
            df,
            sizes,
            np.array(
                sorted(slot for (slot,) in slot_rows if slot is not None), np.int64
            ),
            seed,
        )


@dataclass(frozen=True)
class ShardedMatrix:
    """A matrix hash-partitioned into blocks by row id. Use it as a context manager to unpersist the blocks on exit.

    Each block is a random sample, so class imbalance and duplicate rows cannot cause skew. Blocks depend only on
    the rows, so training is deterministic regardless of storage order, cluster size or task retries.
    """

    spark: SparkSession
    blocks: RDD
    block_count: int
    classes: Sequence[int]
    class_sizes: Sequence[int]
    columns: np.ndarray
    seed: int

    @classmethod
    def pack(
        cls, vectors: LabelledVectors, block_rows: int = BLOCK_ROWS
    ) -> ShardedMatrix:
        """Pack ``vectors`` into blocks of up to roughly ``block_rows`` rows. The ``held_out`` column is optional."""
        df = vectors.rows
        spark = vectors.rows.sparkSession
        classes = list(vectors.class_sizes)
        num_blocks = max(math.ceil(sum(vectors.class_sizes.values()) / block_rows), 1)
        effective_blocks = num_blocks * max(block_rows / BLOCK_ROWS, 1)
        active_cores = min(
            math.ceil(effective_blocks / _MIN_BLOCKS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        # Round up to full waves of tasks so that no core is idle at the end of each pass.
        num_tasks = min(
            active_cores
            * math.ceil(effective_blocks / _MAX_BLOCKS_PER_TASK / active_cores),
            num_blocks,
        )

        key = seeded_hash(vectors.seed, "shard", "row_id")
        held_out = col("held_out") if "held_out" in df.columns else lit(False)
        block_id = pmod(key, lit(num_blocks)).cast("int")
        sorted_df = (
            df.select(
                block_id.alias("block"),
                key.alias("key"),
                "class_code",
                held_out.alias("held_out"),
                "entries",
            )
            .repartitionById(num_tasks, "block")
            .sortWithinPartitions(
                "block", "key", "class_code", "held_out", F.size("entries"), "entries"
            )
            .drop("key")
        )
        schema = ", ".join(["block int", *(f"{name} binary" for name in _BLOCK_ARRAYS)])
        blocks = map_batches(
            sorted_df, partial(_pack_rows, np.array(classes), vectors.columns), schema
        ).rdd.map(_unpack_block)
        sizes = list(vectors.class_sizes.values())
        return cls(
            spark,
            _persist_blocks(blocks),
            num_blocks,
            classes,
            sizes,
            vectors.columns,
            vectors.seed,
        )

    def __enter__(self) -> ShardedMatrix:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    @property
    def rows(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes)

    @property
    def width(self) -> int:
        """The number of columns."""
        return len(self.columns)

    def sample(self, num_rows: int) -> SparseRows:
        """Return up to ``num_rows`` pseudo-random rows, taken in order from the first blocks."""
        sizes = self.blocks.map(
            lambda block: (block.number, len(block.labels))
        ).takeOrdered(num_rows)
        offsets = accumulate((size for _, size in sizes), initial=0)
        slices = {
            index: slice(0, num_rows - offset)
            for (index, _), offset in zip(sizes, offsets)
            if offset < num_rows
        }
        selected = self.blocks.filter(lambda block: block.number in slices)
        samples = selected.map(
            lambda block: (block.number, block.vectors.within(slices[block.number]))
        ).collectAsMap()
        return SparseRows.stacked([samples[index] for index in slices])

    def with_vectors(
        self, transform: Callable[[SparseRows], np.ndarray]
    ) -> ShardedMatrix:
        """Return a view of the cached blocks that lazily applies ``transform`` to the vectors on every pass."""
        return replace(
            self,
            blocks=self.blocks.map(
                lambda block: replace(block, vectors=transform(block.vectors))
            ),
        )

    def head(self, num_blocks: int) -> ShardedMatrix:
        """Return the first ``num_blocks`` blocks as a separately cached matrix."""
        selected = self.blocks.filter(lambda block: block.number < num_blocks)
        num_tasks = min(
            math.ceil(num_blocks / _MIN_BLOCKS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        repartitioned = (
            selected.keyBy(lambda block: block.number)
            .partitionBy(num_tasks, int)
            .values()
        )
        subset = replace(
            self, blocks=_persist_blocks(repartitioned), block_count=num_blocks
        )
        [sizes] = subset.total(partial(_count_labels, len(self.classes)))
        return replace(subset, class_sizes=sizes.astype(np.int64).tolist())

    def total(self, func: Callable[[Block], Sequence[np.ndarray]]) -> list[np.ndarray]:
        """Apply ``func`` to every block and sum the resulting arrays element-wise in a single pass.

        Partial sums are reduced in chunks on the executors, so the driver collects one copy regardless of task count.
        The low mantissa bits of terms and sums are truncated to remove order-dependent rounding differences,
        which training would otherwise amplify into a different model.
        """

        def sum_blocks(
            blocks: Iterator[Block],
        ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            freeze_imports()
            sums = []
            for block in blocks:
                sums = _add_arrays(
                    sums,
                    [
                        _truncate_mantissas(array)
                        for array in broadcast_func.value(block)
                    ],
                )
            return _split_into_chunks(sums)

        with broadcasting(self.spark, func) as broadcast_func:
            chunks, num_tasks = (
                self.blocks.mapPartitions(sum_blocks),
                self.blocks.getNumPartitions(),
            )
            if num_tasks > 1:
                # Each task's partial sums are roughly the size of the model captured by ``func``.
                num_reducers = min(
                    num_tasks * serialized_size(func) // _BYTES_PER_REDUCER + 1,
                    num_tasks,
                )
                chunks = chunks.reduceByKey(np.add, num_reducers, partitionFunc=sum)
            chunks = chunks.mapValues(_truncate_mantissas)
            sums = _concat_chunks(chunks.collectAsMap())
        # Cleanup stops at the cached blocks, so only this pass's shuffle files are removed.
        chunks.cleanShuffleDependencies()
        release_memory()
        return sums


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _split_into_chunks(
    arrays: list[np.ndarray],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Split each array into chunks of rows, keyed by ``(array_index, chunk_index)``."""
    for array_index, array in enumerate(arrays):
        for chunk_index, chunk in enumerate(
            np.array_split(array, array.size // _CELLS_PER_CHUNK + 1)
        ):
            yield (array_index, chunk_index), chunk


def _concat_chunks(chunks: dict[tuple[int, int], np.ndarray]) -> list[np.ndarray]:
    """Reassemble the arrays split by :func:`_split_into_chunks`, popping each chunk to free its memory."""
    by_array = groupby(sorted(chunks), key=lambda key: key[0])
    return [np.concatenate([chunks.pop(key) for key in keys]) for _, keys in by_array]


def _count_labels(classes: int, block: Block) -> list[np.ndarray]:
    return [np.bincount(block.labels, minlength=classes)]


def _pack_rows(
    classes: np.ndarray, columns: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows sorted by ``block`` into one row per block, with a binary column for each of ``_BLOCK_ARRAYS``."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            batch[start:end]
            for start, end in pairwise(
                [*run_starts(np.asarray(batch["block"])), len(batch)]
            )
        )

    for index, runs in groupby(
        chain.from_iterable(map(split_runs, batches)),
        key=lambda run: run["block"][0].as_py(),
    ):
        table = pa.Table.from_batches(runs)
        vectors = SparseRows.from_arrow(table["entries"]).on_columns(columns)
        labels = np.searchsorted(classes, table["class_code"])
        arrays = zip(
            _BLOCK_ARRAYS,
            (
                labels,
                table["held_out"],
                vectors.offsets,
                vectors.slots,
                vectors.weights,
            ),
        )
        packed = {
            name: [np.asarray(values).astype(_BLOCK_ARRAYS[name]).tobytes()]
            for name, values in arrays
        }
        yield pa.record_batch({"block": pa.array([index], pa.int32()), **packed})


def _unpack_block(packed: Row) -> Block:
    labels, held_out, *csr_arrays = (
        np.frombuffer(packed[name], dtype) for name, dtype in _BLOCK_ARRAYS.items()
    )
    return Block(packed.block, labels, held_out, SparseRows(*csr_arrays))


def _add_arrays(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    return [np.add(acc, array, out=acc) for acc, array in zip(left, right)] or right


def _truncate_mantissas(values: np.ndarray) -> np.ndarray:
    """Truncate doubles to ``_SUM_PRECISION_BITS`` significant bits."""
    return (
        np.asarray(values, float).view(np.int64) & -(1 << 53 - _SUM_PRECISION_BITS)
    ).view(float)
