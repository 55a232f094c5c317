"""Spark session setup and the shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One merchant or duplicated row can skew a join; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training runs many short jobs, so reduce the per-job overhead of codegen and call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("spendsift").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendsift-"))
    return sc.getCheckpointDir()
