"""Numeric helpers shared by reports and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_finite(number: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark sorts it above infinity."""
    return F.abs(number) < float("inf")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash determined only by the seed, salt and keys.

    Unlike ``rand``, it is stable across retries and repartitioning. Different salts produce
    independent values even with the same seed.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform_draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Map :func:`seeded_hash` to a uniform value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)
