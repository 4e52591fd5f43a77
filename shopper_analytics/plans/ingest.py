"""Load a delivery's log lines into a durable action table, with a quarantine for bad lines.

Both tables are parquet folders partitioned by the delivered ``file_name``.
A run appends only the lines whose (file_name, line_no) the table does not
hold yet, checking just the partitions of the files it loads. Files become
visible only when a write commits, so running again on the same delivery, or
restarting after a stop at any point, leaves one row per good line and one
quarantine row per bad line, never two, and never deletes anything. Equal
contents on different lines stay separate rows, because a repeated action
counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..streaming.io import exists
from . import delivery

#: Lines of one delivered file that a task writes together, into one file.
LINES_PER_FILE = 5_000_000


@dataclass
class IngestResult:
    """The rows now loaded from this delivery and the line counts of the run."""

    loaded: DataFrame
    quarantined: DataFrame
    counts: dict


def _append_new_lines(df: DataFrame, path: str, files: DataFrame) -> int:
    """Append the lines that the table at ``path`` lacks; returns how many.

    Lines are gathered by delivered file and block of line numbers, so a load
    adds few files and a large delivered file still uses many tasks.
    """
    if exists(df.sparkSession, path):
        stored = df.sparkSession.read.schema(df.schema).parquet(path).join(files, "file_name", "left_semi")
        df = df.join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    added = Observation()
    blocks = df.repartition("file_name", F.floor(F.col("line_no") / LINES_PER_FILE))
    blocks.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("file_name").parquet(path)
    return int(added.get["rows"])


def read_action_table(spark: SparkSession, path: str) -> DataFrame:
    """The durable action table: file_name, line_no and the seven log columns."""
    return spark.read.schema(schemas.PARSED_LOG).parquet(path).select(*schemas.PARSED_LOG.fieldNames())


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.QUARANTINE).parquet(path).select(*schemas.QUARANTINE.fieldNames())


def append_log_lines(raw: DataFrame, table_path: str, quarantine_path: str) -> tuple[int, int]:
    """Add the delivery's new lines to both tables; returns how many good and bad ones were new.

    The lines are parsed once for each table, which costs less than keeping a
    whole parsed delivery.
    """
    files = delivery.lines_of(raw, delivery.LOG_SOURCE).select("file_name").distinct()
    classified = delivery.classify_log_lines(raw)
    good = classified.where(F.col("reason").isNull()).select(*schemas.PARSED_LOG.fieldNames())
    bad = classified.where(F.col("reason").isNotNull()).select(*schemas.QUARANTINE.fieldNames())
    return _append_new_lines(good, table_path, files), _append_new_lines(bad, quarantine_path, files)


def ingest_log_delivery(raw: DataFrame, table_path: str, quarantine_path: str) -> IngestResult:
    """Load good log lines into ``table_path`` and bad ones into ``quarantine_path``.

    ``counts`` holds the lines that this run ``loaded`` and ``quarantined``,
    those that an earlier run had stored (``already_loaded`` and
    ``already_quarantined``) and the ``skipped`` ones (blank or header).
    """
    spark = raw.sparkSession
    log_lines = delivery.lines_of(raw, delivery.LOG_SOURCE)
    files = log_lines.select("file_name").distinct()
    loaded, quarantined = append_log_lines(raw, table_path, quarantine_path)
    found = delivery.classify_log_lines(raw).agg(F.count_if(F.col("reason").isNull()).alias("good"), F.count("reason").alias("bad")).first()
    counts = {
        "loaded": loaded,
        "already_loaded": found["good"] - loaded,
        "quarantined": quarantined,
        "already_quarantined": found["bad"] - quarantined,
        "skipped": log_lines.count() - found["good"] - found["bad"],
    }
    return IngestResult(
        loaded=read_action_table(spark, table_path).join(files, "file_name", "left_semi"),
        quarantined=read_quarantine(spark, quarantine_path).join(files, "file_name", "left_semi"),
        counts=counts,
    )
