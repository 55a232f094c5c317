"""Parse CSV text into records and cells: comma-delimited, quotes escaped by doubling, LF or CRLF line endings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching in linear time and constant stack space.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z|\A\uFEFF){_CELL}(?:,{_CELL})*+"


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping empty lines and the byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving quotes."""
    quoted_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape doubled quotes."""
    content = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT})"', "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def split_lines(text: Column) -> Column:
    """Like :func:`split_records`, but preserve each record's trailing line endings."""
    return regexp_extract_all(text, lit(rf"{_RECORD}(?:\r?\n)*+"), 0)


def strip_line_endings(line: Column) -> Column:
    """Strip trailing line endings from a line returned by :func:`split_lines`."""
    return regexp_replace(line, r"(?<!\n)(?:\r?\n)++\z", "")


def end_of_first_line(text: Column, starts_quoted: bool) -> Column:
    """Return the character count up to and including the first unquoted line feed, or 0 if there is none."""
    closing_quote_pattern = '[^"]*+"' if starts_quoted else ""
    return length(
        regexp_extract(text, rf'\A{closing_quote_pattern}(?:[^"\n]++|"[^"]*+")*+\n', 0)
    )


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
