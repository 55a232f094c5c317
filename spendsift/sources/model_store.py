"""Persistence of fitted model state as Parquet, so that loading a model never executes code from a file."""

from __future__ import annotations

import io
import json
from collections import defaultdict
from dataclasses import fields, is_dataclass
from types import NoneType, UnionType
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from spendsift.sources.filesystem import require_path
from spendsift.tasks import MAX_BROADCAST_BYTES
from spendsift.workspace import local_frame

State = TypeVar("State")

_SCHEMA = "item int, start bigint, content binary"
_CHUNK_BYTES = 2**24
_DOCUMENT_ITEM_ID = -1


def save_state(spark: SparkSession, path: str, state: Any) -> None:
    """Serialize nested dataclasses and plain values as a JSON document, and each array in NumPy format."""
    items: dict[int, bytes] = {}

    def encode(value: Any) -> dict | int:
        if is_dataclass(value):
            return {field.name: getattr(value, field.name) for field in fields(value)}
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        items[len(items)] = buffer.getvalue()
        return len(items) - 1

    document = json.dumps(state, default=encode).encode()
    if (size := len(document) + sum(map(len, items.values()))) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"The model takes {size:,} bytes, more than the {MAX_BROADCAST_BYTES:,} that may be loaded."
        )
    chunks = [
        (item_id, start, content[start : start + _CHUNK_BYTES])
        for item_id, content in {**items, _DOCUMENT_ITEM_ID: document}.items()
        for start in range(0, len(content), _CHUNK_BYTES)
    ]
    num_files = size // _CHUNK_BYTES + 1
    local_frame(spark, chunks, _SCHEMA).coalesce(num_files).write.mode(
        "overwrite"
    ).parquet(path)


def load_state(spark: SparkSession, path: str, state_type: type[State]) -> State:
    """Deserialize state written by :func:`save_state`, using the type annotations of ``state_type``."""
    items: dict[int, bytearray] = defaultdict(bytearray)
    for item_id, _, content in sorted(
        spark.read.schema(_SCHEMA)
        .parquet(require_path(spark, path, "saved state"))
        .collect()
    ):
        items[item_id] += content

    def decode(value: Any, target_type: Any) -> Any:
        if value is None:
            return None
        if isinstance(target_type, UnionType):
            return decode(
                value,
                next(
                    member
                    for member in get_args(target_type)
                    if _matches_type(member, value)
                ),
            )
        if target_type is np.ndarray:
            return np.load(io.BytesIO(items[value]), allow_pickle=False)
        if is_dataclass(target_type):
            return target_type(
                **{
                    name: decode(value[name], hint)
                    for name, hint in get_type_hints(target_type).items()
                }
            )
        if get_origin(target_type) in (list, tuple):
            return get_origin(target_type)(
                decode(element, get_args(target_type)[0]) for element in value
            )
        return value

    return decode(json.loads(items[_DOCUMENT_ITEM_ID]), state_type)


def _matches_type(member: Any, value: Any) -> bool:
    """Return whether a serialized value matches the given ``member`` of a union type."""
    return (
        {field.name for field in fields(member)} == value.keys()
        if is_dataclass(member)
        else member is not NoneType
    )
