"""Exact deduplication by a tree-merge of digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .storage import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """Find documents whose normalised texts are equal and the one of each group that stays.

    Every input partition becomes a run of SHA-256 digests in digest order. A
    round then merges the runs of ``fan_in`` neighbours into one and keeps, for
    each digest, the smallest id and the number of copies; the rounds end with
    a single run. Spark's grouping does the merging and doesn't rely on the
    order of the runs. It merges within the tasks first, so a group of copies
    sends one row a run and round, however large it is.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Empty and null texts are equal. A row without an id never
    stays if its group has an id; rows that repeat the id that stays all do. An
    empty table gives no rows; other columns are ignored.
    """
    digests = docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(normal_text(F.col(text_col)), 256)).alias("digest"),
        F.spark_partition_id().alias("run"),
    )
    digests = written(digests.sortWithinPartitions("digest", "doc_id"), "digest-runs")
    runs = digests.agg(F.max("run")).first()[0]
    runs = 1 if runs is None else runs + 1
    merged = digests.select("run", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    while True:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest").agg(
            F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies")
        )
        runs = -(-runs // fan_in)
        if runs == 1:
            break
    groups = merged.where("copies > 1").select("digest", "keep_id", "copies")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
