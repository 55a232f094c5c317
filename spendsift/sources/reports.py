"""CSV and JSON outputs for users and downstream tools."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from spendsift.workspace import task_count

# Standard CSV: embedded quotes are doubled, whitespace is preserved, null is an empty cell and '' is "".
_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Overwrite ``path`` with ``columns`` as CSV, sorted by ``order_by`` across part files of any number and size."""
    df.orderBy(*order_by).select(*columns).write.mode("overwrite").options(
        **_DIALECT
    ).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv`, distinguishing between null, '' and 'null'."""
    # By default a quoted empty cell matches nullValue. Use a sentinel that appears in no cell
    # so that only unquoted empty cells are read as null.
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path, header=True, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


def write_report(
    summary: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
    columns: Sequence[Column | str] = (),
    header: bool = True,
) -> None:
    """Overwrite ``path`` with a small aggregate as a single sorted CSV file, or one per output partition.

    ``columns`` selects the output columns after sorting.
    """
    report = _repartition_for_output(summary, partition_by)
    if order_by:
        report = report.sortWithinPartitions(*partition_by, *order_by)
    if columns:
        report = report.select(*partition_by, *columns)
    report.write.mode("overwrite").partitionBy(*partition_by).options(**_DIALECT).csv(
        path, header=header
    )


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with a single JSON Lines file, or one per output partition."""
    _repartition_for_output(df, partition_by).write.mode("overwrite").partitionBy(
        *partition_by
    ).json(path, ignoreNullFields=False)


def _repartition_for_output(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return (
        df.repartition(task_count(df.sparkSession), *partition_by)
        if partition_by
        else df.repartition(1)
    )
