r"""Render canonical turns as training text with loss masks and parse it back, using only built-in DataFrame functions.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text contains one of these
three markers, with any number of backslashes after its ``<``, one more backslash is inserted. This prevents turn
injection, is fully reversible, and leaves all other text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

TRAINED_ROLE = "assistant"

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_TAIL = r"(\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    """Escape any template markers in ``text``."""
    return regexp_replace(text, f"<{_MARKER_TAIL}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_TAIL}", "<$1")


def format_conversations(
    records: DataFrame, positions_per_piece: int = 1024
) -> DataFrame:
    """Render the output of ``normalize_turns`` as ``conv_id``, ``piece``, ``formatted`` and ``loss_spans``.

    Conversations are split into pieces of ``positions_per_piece`` positions, so very long ones are spread across
    tasks to avoid skew; typical ones fit in piece 0. Each loss span holds the zero-based ``start`` and ``end`` of
    one assistant text, as code point offsets into ``formatted``.

    Records are ordered by position (nulls last), with ties broken by their turns. Duplicate records are kept, and
    null ``conv_id`` values form one conversation. Records without turns are skipped, and empty input yields no rows.
    """
    piece = expr(f"position div {int(positions_per_piece)}").alias("piece")
    window = Window.partitionBy("conv_id", "piece").orderBy(
        asc_nulls_last("position"), "turns"
    )
    numbered = records.select("conv_id", "position", piece, "turns").withColumn(
        "record", row_number().over(window)
    )
    turns = numbered.select(
        "conv_id", "piece", "record", posexplode("turns").alias("place", "turn")
    )

    text = escape(col("turn.text"))
    rendered_turn = concat(
        lit(_OPEN), escape(col("turn.role")), lit(_TEXT), text, lit(_CLOSE)
    )
    running_window = (
        Window.partitionBy("conv_id", "piece")
        .orderBy("record", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    trained_chars = when(col("turn.role") == TRAINED_ROLE, length(text))
    rendered_df = turns.withColumns(
        {"written": rendered_turn, "trained_chars": trained_chars}
    ).drop("turn")
    rendered_df = rendered_df.withColumn(
        "end", F.sum(length("written")).over(running_window) - len(_CLOSE)
    )

    span = struct((col("end") - col("trained_chars")).alias("start"), "end")
    return rendered_df.groupBy("conv_id", "piece").agg(
        array_join(
            sort_array(collect_list(struct("end", "written"))).written, ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("trained_chars").isNotNull(), span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted piece back into an array of ``role`` and ``text`` structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = split(substr(rendered_turn, lit(len(_OPEN) + 1)), _TEXT)
        return struct(
            unescape(parts[0]).alias("role"), unescape(get(parts, 1)).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by each loss span."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substr(
                formatted,
                (span.start + 1).cast("int"),
                (span.end - span.start).cast("int"),
            )
        )

    return transform(loss_spans, extract_span_text)
