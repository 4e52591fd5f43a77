"""Spark session and durable-folder helpers.

Jobs that cut lineage or keep state write under the cluster's shared
checkpoint folder, read from the session setting ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "shopper-analytics", master: str | None = None, **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    join partitions and turns a sort-merge join into a broadcast only after
    measuring the smaller side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the session must name one (``spark.checkpoint.dir``) that
    every executor reaches; this raises otherwise. A local-mode session,
    whose executors share the driver's disk, gets a fresh temporary folder
    as its context's checkpoint folder when it names none.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopper-analytics-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach before running this job"
        )
    return root


def durable_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def fresh_durable_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return durable_path(spark, f"{prefix}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (``checkpoint``) so a lost executor does not replay its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(durable_path(spark, "checkpoints"))
    return df.checkpoint(eager=True)
