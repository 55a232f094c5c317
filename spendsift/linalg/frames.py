"""Conversions between DataFrame columns of sparse vectors and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendsift.linalg.sparse import SparseRows
from spendsift.tasks import broadcast, map_batches, map_column
from spendsift.workspace import repartition_for_compute

# Dense rows are about 100x larger than sparse ones, so they are emitted in smaller batches.
_DENSE_ROWS = 1_000

_PACKED_ENTRY = np.dtype([("slot", "<i4"), ("weight", "<f8")])


def densify(
    df: DataFrame, transform: Callable[[SparseRows], np.ndarray], output_col: str
) -> DataFrame:
    """Apply ``transform`` to ``entries`` and return ``row_id, class_code`` and the dense vector in ``output_col``."""
    broadcast_transform = broadcast(df.sparkSession, transform)

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, _DENSE_ROWS)
                for start in range(0, len(batch), _DENSE_ROWS)
            ):
                dense = broadcast_transform.value(
                    SparseRows.from_arrow(chunk["entries"])
                )
                yield chunk.drop_columns("entries").append_column(
                    output_col, to_list_array(dense)
                )

    sparse_df = repartition_for_compute(df).select("row_id", "class_code", "entries")
    return map_batches(
        sparse_df,
        map_rows,
        f"row_id bigint, class_code int, {output_col} array<double>",
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def vector_frame(
    spark: SparkSession,
    metadata: Mapping[str, np.ndarray],
    output_col: str,
    slots: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Build a DataFrame of the ``metadata`` columns, with each row of model ``weights`` as sparse entries."""
    rows = SparseRows.of_lengths(
        np.full(len(weights), len(slots)), np.tile(slots, len(weights)), weights.ravel()
    )
    return spark.createDataFrame(pa.table({**metadata, output_col: rows.to_arrow()}))


def with_packed_vector(df: DataFrame) -> DataFrame:
    """Replace ``entries`` with a binary ``vector`` column, which is much cheaper to sort and shuffle."""

    def pack_entries(entries: pa.Array) -> pa.Array:
        return pack(SparseRows.from_arrow(entries))

    packed = map_column(df.sparkSession, col("entries"), pack_entries, "binary")
    return df.withColumn("vector", packed).drop("entries")


def pack(rows: SparseRows) -> pa.Array:
    """Serialise each row to a single binary value."""
    entries = np.rec.fromarrays([rows.slots, rows.weights], dtype=_PACKED_ENTRY)
    offsets = (rows.offsets * _PACKED_ENTRY.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())],
    )


def unpack_vectors(packed: pa.Array) -> SparseRows:
    """Deserialise the output of :func:`pack` into sparse rows."""
    values = packed.to_numpy(zero_copy_only=False)
    entries = np.frombuffer(b"".join(values), _PACKED_ENTRY)
    lengths = np.fromiter(map(len, values), np.int64) // _PACKED_ENTRY.itemsize
    return SparseRows.of_lengths(
        lengths, entries["slot"].copy(), entries["weight"].copy()
    )
