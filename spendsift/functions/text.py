"""Text normalization and tokenization."""

from __future__ import annotations

from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    zip_with,
)

# Java matches an enumerated character class with one table lookup, several times faster than "a-z0-9".
_ALPHANUMERIC = ascii_lowercase + digits
_IS_ALPHANUMERIC = bytes(chr(byte) in _ALPHANUMERIC for byte in range(256))


def to_lowercase(text: Column | str) -> Column:
    """Lowercase the text, converting null to an empty string."""
    return lower(coalesce(text, lit("")))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, replace each sequence of characters outside ``a-z0-9&`` with one space, and trim.

    Null becomes an empty string. Ampersands are preserved because labels such as "food & drink" use them.
    """
    return trim(regexp_replace(to_lowercase(text), f"[^{_ALPHANUMERIC}&]+", " "))


def tokenize(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens of two or more characters. Null yields an empty array."""
    return regexp_extract_all(to_lowercase(text), lit(f"[{_ALPHANUMERIC}]{{2,}}"), 0)


def tokenize_batch(texts: pa.Array) -> pa.Array:
    """Tokenize an Arrow batch of :func:`to_lowercase` output within a task, matching :func:`tokenize`.

    Strings are much cheaper to transfer to a task than token arrays. Tokens are extracted directly from the UTF-8
    bytes, which is safe because multi-byte characters never contain ASCII letter or digit bytes.
    """
    empty, space = pa.array([b"", b" "], pa.large_binary())
    _, offsets, data = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, space
    ).buffers()
    text_starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
    is_alphanumeric = np.frombuffer(
        data.to_pybytes().translate(_IS_ALPHANUMERIC), bool, text_starts[-1]
    )
    boundaries = np.flatnonzero(np.diff(is_alphanumeric, prepend=False, append=True))
    # Segments alternate between alphanumeric sequences and separators.
    segments = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data]
    )
    token_idx = 2 * np.flatnonzero(np.diff(boundaries)[::2] > 1)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries[token_idx], text_starts), segments.take(token_idx)
    )


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all word n-grams of length ``n`` as space-separated strings."""
    count = greatest(size(tokens) - (n - 1), lit(0))
    ngrams = F.slice(tokens, 1, count) if n > 1 else tokens
    for start in range(2, n + 1):
        ngrams = zip_with(
            ngrams, F.slice(tokens, start, count), lambda a, b: concat(a, lit(" "), b)
        )
    return ngrams
