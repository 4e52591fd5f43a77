"""Tables written to the cluster's shared folder between steps of one operator."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import fresh_durable_path

#: Rows of a narrow table that may be sent whole to every executor, some 20 MB.
FEW_ROWS = 1_000_000

#: Documents that a task turns into Python objects at a time.
SLICE_ROWS = 500


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, so that few texts are unpacked at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    return_memory()


def return_memory() -> None:
    """Give the system what a task has freed, which the C library keeps otherwise; workers outlive their tasks."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, which may be any URI Spark can read."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table under ``spark.checkpoint.dir`` and read back.

    Later steps neither repeat the work nor depend on the executor that did it.
    """
    path = fresh_durable_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(df: DataFrame, narrow: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join wide rows with a table of a few numbers a row.

    ``narrow`` is written and counted. Up to ``FEW_ROWS`` rows go to every
    executor, which saves shuffling the wide rows; for more, Spark chooses the join.
    """
    narrow = written(narrow, "narrow")
    return df.join(F.broadcast(narrow) if narrow.count() <= FEW_ROWS else narrow, on, how)
