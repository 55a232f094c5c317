"""Label encoding: map class names to integer codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, get, lit, nullif

from spendsift.operators.classes import count_classes


@dataclass(frozen=True)
class LabelCodes:
    """Training class names and their row counts, indexed from 0 in code point order."""

    names: list[str]
    sizes: list[int]

    @classmethod
    def fit(cls, train_df: DataFrame) -> LabelCodes:
        """Fit the label encoding on the ``category`` column."""
        class_counts = count_classes(train_df, "category")
        return cls(list(class_counts), list(class_counts.values()))

    @property
    def code_sizes(self) -> dict[int, int]:
        """The number of training rows per class code."""
        return dict(enumerate(self.sizes))

    def encode(self, name: Column) -> Column:
        """Map a class name to its code, or to null if the class was not seen in training."""
        return nullif(array_position(self._names(), name) - 1, lit(-1)).cast("int")

    def decode(self, code: Column) -> Column:
        """Map a code back to its class name."""
        return get(self._names(), code)

    def _names(self) -> Column:
        return lit(self.names).cast("array<string>")
