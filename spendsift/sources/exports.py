"""Parallel parsing of bulk CSV exports: a few large files whose quoted cells may contain line breaks.

Files are read as text blocks with arbitrary boundaries. The parity of the preceding quote count determines whether
a block starts inside a quoted cell, and thus where its first complete record begins. Blocks are re-split at those
offsets into segments of complete records, which are parsed independently. Record numbers come from running totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from spendsift.functions.csv_text import (
    count_character,
    end_of_first_line,
    split_lines,
    strip_line_endings,
)
from spendsift.operators.ranking import number_across_chunks, with_running_totals
from spendsift.schemas import BANK, SOURCES
from spendsift.sources.filesystem import require_path
from spendsift.sources.uploads import (
    HEADERS,
    cast_raw_fields,
    with_cells,
    with_positions,
)
from spendsift.tasks import map_batches
from spendsift.workspace import materialize, materialize_summary

MAX_SEGMENT_CHARACTERS = 2**26

_BLOCK_BYTES = 2**14


def read_export(
    spark: SparkSession, path: str, source: str, strict: bool = False
) -> DataFrame:
    """Read a CSV file or directory as raw feed rows, with a one-based ``row_no`` in file order.

    With ``strict``, a non-numeric amount or a fractional user ID fails the job.
    """
    segments = split_into_segments(
        _read_blocks(spark, require_path(spark, path, f"the {source} export"), source)
    )
    missing = segments.select(explode("missing_columns")).distinct().collect()
    if missing:
        raise ValueError(
            f"The {source} export at {path} lacks the columns {sorted(name for (name,) in missing)}"
        )
    row_counts = segments.groupBy("source_name", "export_id").agg(
        (F.max("running_records") - 1).alias("rows")
    )
    offsets = with_running_totals(row_counts, ["source_name"], "export_id", "rows")
    offsets = materialize_summary(
        offsets.select(
            "export_id", (col("running_rows") - col("rows")).alias("earlier_rows")
        )
    )
    records = export_records(segments).join(offsets, "export_id")
    rows = records.select(
        (col("earlier_rows") + col("record_no")).alias("row_no"), *HEADERS[source]
    )
    return cast_raw_fields(rows, format_string("record %d", "row_no"), strict)


def split_into_segments(blocks: DataFrame) -> DataFrame:
    """Regroup ``export_blocks`` rows into materialized segments with ``lines`` and their file's column positions.

    A line is a record plus its trailing line breaks. An unclosed quote would turn the rest of a file into
    one segment, so a segment longer than ``MAX_SEGMENT_CHARACTERS`` fails the job.
    """
    file_keys = ["source_name", "export_id"]
    text = col("csv_text")
    blocks = blocks.where(col("source_name").isin(*SOURCES))
    boundaries = _find_segment_boundaries(blocks, file_keys)
    head = left(text, col("cut"))
    tail = substr(text, col("cut") + 1)
    joined = blocks.join(boundaries, [*file_keys, "block_id"])
    fragments = joined.select(
        *file_keys, "block_id", inline(_assign_to_segments(head, tail))
    )
    segment_text = array_join(
        sort_array(collect_list(struct("block_id", "piece"))).piece, ""
    )
    # Prepend a newline so that a mid-file byte-order mark is not mistaken for the file's leading BOM.
    prefixed_text = when(col("segment") == 0, text).otherwise(concat(lit("\n"), text))
    segments = (
        fragments.groupBy(*file_keys, "segment")
        .agg(segment_text.alias("csv_text"))
        .select(
            *file_keys,
            "segment",
            count_character(text, "\n").alias("line_feeds"),
            split_lines(prefixed_text).alias("lines"),
        )
        .withColumn("records", size("lines"))
    )
    materialized = materialize(segments, "segments")
    totals = with_running_totals(
        materialized.drop("lines"), file_keys, "segment", "records", "line_feeds"
    )
    has_header = (
        (col("records") > 0) & (col("records") == col("running_records"))
    ).alias("has_header")
    totals = totals.select(
        *file_keys, "segment", "running_records", "running_line_feeds", has_header
    )
    totals = materialize(totals, "segment-totals")
    first_lines = materialized.select(
        *file_keys, "segment", concat(lit("\n"), get("lines", 0)).alias("csv_text")
    )
    headers = with_positions(
        first_lines.join(totals.where("has_header"), [*file_keys, "segment"]).select(
            *file_keys, "csv_text"
        )
    )
    return materialized.join(totals.drop("has_header"), [*file_keys, "segment"]).join(
        materialize_summary(headers.drop("csv_text")), file_keys
    )


def export_records(segments: DataFrame) -> DataFrame:
    """Return ``source_name, export_id, record_no, line_no`` and the string cells of each non-header record.

    Files that are missing a required column produce no records.
    """
    # Most lines have one line feed. Carry only the positions of the extra ones per record, not the whole segment.
    extra_newlines = transform(
        "lines",
        lambda line, index: array_repeat(index, count_character(line, "\n") - 1),
    )
    valid_segments = segments.where(size("missing_columns") == 0).withColumns(
        {
            "further_feeds": flatten(extra_newlines),
            "first_line_no": col("running_line_feeds")
            - count_character(array_join("lines", ""), "\n")
            + 1,
        }
    )
    records = valid_segments.select(
        "*", posexplode("lines").alias("place", "line")
    ).drop("lines")
    extra_lines_before = size(
        F.filter("further_feeds", lambda index: index < col("place"))
    )
    numbered = records.withColumns(
        {
            "record_no": col("running_records") - col("records") + col("place"),
            "line_no": col("first_line_no") + col("place") + extra_lines_before,
        }
    )
    parsed = with_cells(
        numbered.where(col("record_no") > 0), strip_line_endings(col("line"))
    )
    return parsed.select(
        "source_name", "export_id", "record_no", "line_no", *HEADERS[BANK]
    )


def _find_segment_boundaries(blocks: DataFrame, file_keys: list[str]) -> DataFrame:
    """Find the offset after each block's first unquoted line break (``cut``, 0 if none) and the segment after it."""
    text = col("csv_text")
    block_stats = blocks.select(
        *file_keys,
        "block_id",
        length(text).alias("length"),
        count_character(text, '"').alias("quotes"),
        array(
            *(end_of_first_line(text, in_quotes) for in_quotes in (False, True))
        ).alias("cuts"),
    )
    offset = col("cuts")[((col("running_quotes") - col("quotes")) % 2).cast("int")]
    block_offsets = with_running_totals(block_stats, file_keys, "block_id", "quotes")
    block_offsets = block_offsets.select(
        *file_keys,
        "block_id",
        "length",
        offset.alias("cut"),
        (offset > 0).cast("int").alias("starts"),
    )
    boundaries = materialize(
        with_running_totals(block_offsets, file_keys, "block_id", "starts"),
        "block-cuts",
    )

    fragment_lengths = boundaries.select(
        *file_keys, inline(_assign_to_segments(col("cut"), col("length") - col("cut")))
    )
    segment_lengths = fragment_lengths.groupBy(*file_keys, "segment").agg(
        F.sum("piece").alias("length")
    )
    if oversized := segment_lengths.where(
        col("length") > MAX_SEGMENT_CHARACTERS
    ).first():
        raise ValueError(
            f"A {oversized.source_name} record runs on for {oversized.length:,} characters; is a quote open?"
        )
    return boundaries.select(*file_keys, "block_id", "cut", "running_starts")


def _assign_to_segments(head: Column, tail: Column) -> Column:
    """Assign a block's ``head`` (before the boundary) to the previous segment and its ``tail`` to the current one."""
    assignments = (col("running_starts") - 1, head), (col("running_starts"), tail)
    return array(
        *(
            struct(segment.alias("segment"), fragment.alias("piece"))
            for segment, fragment in assignments
        )
    )


def _read_blocks(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read files into materialized blocks of complete lines. Spark splits on any line feed, even inside quotes.

    Each input split is read sequentially by one task, which concatenates its lines without a shuffle. The blocks
    are materialized immediately because another scan might split the files differently.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    raw_blocks = map_batches(
        lines,
        _join_lines,
        "file_path string, file_block_start bigint, index bigint, csv_text string",
    )
    materialized = materialize(raw_blocks, "blocks").withColumn(
        "chunk", struct("file_path", "file_block_start")
    )
    blocks = number_across_chunks(materialized).withColumnRenamed("number", "block_id")
    export_ids = materialize_summary(
        blocks.groupBy("file_path").agg(F.min("block_id").alias("export_id"))
    )
    source_name = lit(source).alias("source_name")
    return blocks.join(export_ids, "file_path").select(
        "block_id", "export_id", source_name, "csv_text"
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's consecutive lines into blocks of about ``_BLOCK_BYTES`` with a sequential ``index``."""
    block_count = 0
    for batch in filter(len, batches):
        splits = batch.drop_columns("value")
        lines = pc.binary_join_element_wise(batch["value"], "\n", "")
        lengths = np.asarray(pc.binary_length(lines), np.int64)
        is_block_start = (
            np.diff((lengths.cumsum() - lengths) // _BLOCK_BYTES, prepend=-1) > 0
        )
        for column in splits.columns:
            is_block_start[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
        starts = np.flatnonzero(is_block_start)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(starts, len(lines)).astype(np.int32), lines
            ),
            "",
        )
        index = pa.array(block_count + np.arange(len(starts)))
        yield splits.take(starts).append_column("index", index).append_column(
            "csv_text", texts
        )
        block_count += len(starts)
