"""Normalise chat records with mixed layouts into canonical turns, using only built-in DataFrame functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The fingerprint selects a
declared layout, which maps fields to roles and texts. Fields that no layout reads are excluded from the
fingerprint, so extra metadata does not affect layout detection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    nullif,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class TurnSpec:
    """The field mapping used to extract a turn from a record.

    The text is the ``texts`` fields joined by a blank line. The role is either the constant ``role`` or the value
    of ``role_field``. If ``each`` names an array, every element becomes a turn and fields are relative to that
    element. Use dot notation for nested fields.
    """

    texts: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    each: str | None = None

    def paths(self) -> list[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return [prefix + field for field in (*self.texts, self.role_field) if field]


@dataclass(frozen=True)
class Layout:
    """The turn specs for one record format. All their field paths are required unless listed in ``optional``."""

    name: str
    turns: tuple[TurnSpec, ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        paths = frozenset(path for spec in self.turns for path in spec.paths())
        for count in range(len(self.optional) + 1):
            yield from (
                paths.difference(omitted)
                for omitted in combinations(self.optional, count)
            )


_SYSTEM = TurnSpec(("system",), role="system")

LAYOUTS = (
    Layout("turn", (TurnSpec(("text",), role_field="role"),)),
    Layout(
        "messages",
        (_SYSTEM, TurnSpec(("content",), role_field="role", each="messages")),
        ("system",),
    ),
    Layout(
        "speakers",
        (_SYSTEM, TurnSpec(("value",), role_field="from", each="conversations")),
        ("system",),
    ),
    Layout(
        "thread",
        (
            TurnSpec(
                ("content.text",), role_field="author.role", each="thread.messages"
            ),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
        ("system",),
    ),
    Layout(
        "question",
        (_SYSTEM, TurnSpec(("question",), "user"), TurnSpec(("answer",), "assistant")),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
        ("system", "input"),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns`` for each row of ``records``.

    ``records`` must have ``conv_id``, ``position`` (order within the conversation) and ``record`` (a JSON string);
    other columns are ignored. ``turns`` is an array of ``role`` and ``text`` structs, with nulls replaced by empty
    strings. A turn with only optional fields is dropped if they are all null or empty. Null, malformed and
    unrecognised records are kept, with null ``layout`` and ``turns``.
    """
    path_sets = [paths for layout in layouts for paths in layout.path_sets()]
    if len(set(path_sets)) < len(path_sets):
        raise ValueError(
            "Two layouts have the same fields, so no fingerprint can tell them apart."
        )
    known_paths = frozenset().union(*path_sets)
    record = col("record")
    parsed = records.select(
        "conv_id", "position", try_parse_json("record").alias("record")
    )
    fingerprinted = parsed.withColumn(
        "fingerprint", _fingerprint(_field_paths(record, known_paths))
    )

    def match_layout(values: Sequence[Column]) -> Column:
        fingerprints = (
            [_fingerprint(lit(list(paths))) for paths in layout.path_sets()]
            for layout in layouts
        )
        return coalesce(
            *(
                when(col("fingerprint").isin(keys), value)
                for keys, value in zip(fingerprints, values)
            )
        )

    name = match_layout([lit(layout.name) for layout in layouts])
    turns = match_layout(
        [
            concat(*(_extract_turns(record, spec, layout) for spec in layout.turns))
            for layout in layouts
        ]
    )
    return fingerprinted.select(
        "conv_id", "position", "fingerprint", name.alias("layout"), turns.alias("turns")
    )


def _fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(array_distinct(paths)))


def _field_paths(
    variant: Column, known_paths: frozenset[str], prefix: str = ""
) -> Column:
    """Recursively find the ``known_paths`` that resolve to a scalar or null in ``variant``."""
    fields = try_variant_get(variant, "$", "map<string, variant>")

    def get_child_paths(segment: str) -> Column:
        child = try_element_at(fields, lit(segment.removesuffix("[]")))
        path = prefix + segment
        if path in known_paths:
            return when(
                ~schema_of_variant(child).rlike("^(OBJECT|ARRAY)"), array(lit(path))
            )
        if segment.endswith("[]"):
            elements = try_variant_get(child, "$", "array<variant>")
            return flatten(
                transform(
                    elements,
                    lambda element: _field_paths(element, known_paths, f"{path}."),
                )
            )
        return _field_paths(child, known_paths, f"{path}.")

    segments = sorted(
        {
            path.removeprefix(prefix).partition(".")[0]
            for path in known_paths
            if path.startswith(prefix)
        }
    )
    return flatten(array_compact(array(*map(get_child_paths, segments))))


def _extract_turns(record: Column, spec: TurnSpec, layout: Layout) -> Column:
    """Extract an array of canonical turns from ``record`` according to ``spec``."""

    def get_field(source: Column, name: str) -> Column:
        value = try_variant_get(source, f"$.{name}", "string")
        return nullif(value, lit("")) if name in layout.optional else value

    def build_turn(source: Column) -> Column:
        role = get_field(source, spec.role_field) if spec.role_field else lit(spec.role)
        aliases = create_map(*map(lit, chain(*ROLE_ALIASES.items())))
        text = concat_ws("\n\n", *(get_field(source, name) for name in spec.texts))
        return struct(
            coalesce(try_element_at(aliases, role), role, lit("")).alias("role"),
            text.alias("text"),
        )

    if spec.each:
        return transform(
            try_variant_get(record, f"$.{spec.each}", "array<variant>"), build_turn
        )
    is_required = not set(spec.texts) <= set(layout.optional)
    return F.filter(
        array(build_turn(record)), lambda turn: lit(is_required) | (turn.text != "")
    )
