"""Streaming sources and batch-versioned sinks."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the files under ``path``, or over one file when ``path`` names a file.

    New files dropped into the folder are picked up by later triggers; each
    file is read once, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path, fmt):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _is_file(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` names a single data file rather than a folder of them."""
    if not exists(spark, path):
        return False
    files = spark.read.format(fmt).load(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def append_missing(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    Files become visible only when a write commits, so after a failed attempt
    a rerun finds exactly the rows still missing: appends are idempotent and
    nothing is ever deleted.
    """
    spark = df.sparkSession
    if exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        df = df.join(stored.select(*keys), keys, "left_anti")
    df.write.mode("append").parquet(path)


def batch_path(path: str, batch_id: int) -> str:
    """The folder that holds the rows of one batch of the table at ``path``."""
    return os.path.join(path, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Store one micro-batch's rows in its own folder; a replayed batch adds only what is missing.

    Only that folder is looked into, so a batch costs the same however many
    came before it.
    """
    append_missing(df, batch_path(path, batch_id), keys)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a file or a folder Spark can list)."""
    probe = T.StructType([T.StructField("_probe", T.StringType())])
    try:
        spark.read.schema(probe).format("parquet").load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc):
            return False
        raise
    return True


FINISHED_BASES = T.StructType([T.StructField("upto", T.LongType()), T.StructField("folder", T.StringType())])


def base_path(path: str) -> str:
    """Folder of compacted bases of the change table at ``path``."""
    return path.rstrip("/") + "_base"


def _finished_bases(path: str) -> str:
    """A table that lists each base once it is whole: the last batch in it and its folder."""
    return path.rstrip("/") + "_finished_bases"


def _newest_base(spark: SparkSession, path: str, schema: T.StructType):
    """(rows, batch) of the newest finished base, or (None, -1) when there is none."""
    finished = _finished_bases(path)
    if not exists(spark, finished):
        return None, -1
    newest = spark.read.schema(FINISHED_BASES).parquet(finished).agg(F.max(F.struct("upto", "folder"))).first()[0]
    if newest is None:
        return None, -1
    return spark.read.schema(schema).parquet(os.path.join(base_path(path), newest["folder"])), newest["upto"]


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The newest batch that the stream with this checkpoint has finished (-1 if none)."""
    commits = os.path.join(checkpoint, "commits")
    if not exists(spark, commits):
        return -1
    names = spark.read.text(commits).select(F.col("_metadata.file_name").alias("name"))
    newest = names.agg(F.max(F.col("name").try_cast("long"))).first()[0]
    return -1 if newest is None else newest


def _latest_rows(spark, path, schema, keys, base, after: int, upto: int | None = None) -> DataFrame:
    """The newest row of every key in ``base`` and the batches later than ``after``, up to ``upto``."""
    data_schema = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    changes = spark.read.schema(data_schema).parquet(path).where(F.col(BATCH) > after)
    if upto is not None:
        changes = changes.where(F.col(BATCH) <= upto)
    if base is not None:
        changes = changes.unionByName(base.withColumn(BATCH, F.lit(after).cast("long")))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest published row of every key from a table of per-batch changes.

    When the table has been compacted, only the newest base and the batches
    after it are read.
    """
    base, upto = _newest_base(spark, path, schema)
    if not exists(spark, path):
        return base if base is not None else spark.createDataFrame([], schema)
    return _latest_rows(spark, path, schema, keys, base, upto)


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], checkpoint: str) -> int:
    """Fold every committed batch into a new base; returns the newest batch folded in (-1 if none).

    Readers then skip the folded batches. A batch counts as committed once the
    stream's ``checkpoint`` says so; one that stopped half-way and will be
    replayed stays out. A base is used only after it has been written whole: an
    interrupted compaction leaves a folder that nothing reads. Nothing is
    deleted: older bases and batch folders stay until an operator prunes them.
    Safe to run next to a live query.
    """
    upto = last_committed_batch(spark, checkpoint)
    base, current = _newest_base(spark, path, schema)
    if upto <= current or not exists(spark, path):
        return current
    folder = f"upto-{upto}-{uuid.uuid4().hex}"
    _latest_rows(spark, path, schema, keys, base, current, upto).write.parquet(os.path.join(base_path(path), folder))
    spark.createDataFrame([(upto, folder)], FINISHED_BASES).coalesce(1).write.mode("append").parquet(_finished_bases(path))
    return upto


def read_latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch folder of a table of per-batch snapshots."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    data_schema = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    snapshots = spark.read.schema(data_schema).parquet(path)
    newest = snapshots.select(F.max(BATCH).alias("newest"))
    return snapshots.join(newest, snapshots[BATCH] == newest["newest"], "left_semi").select(*schema.fieldNames())
