"""Rows dealt to tasks by a key before they are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` hash partitioned on ``keys`` into ``spark.sql.shuffle.partitions`` parts.

    For groupings that leave almost as many rows as they read: summing inside
    the tasks that read the input would fill their memory and save nothing. The
    parts are never merged into larger ones, so a task's memory doesn't grow with
    the input as long as the number of parts does.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
