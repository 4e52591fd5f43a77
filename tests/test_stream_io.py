"""Batch-versioned sinks: replaying a batch adds nothing, the newest row or snapshot wins."""

import os

from pyspark.sql import types as T

from shopper_analytics.streaming import io

from .conftest import commit

SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("popularity", T.LongType())])


def test_replayed_batch_appends_only_missing_rows(spark, scratch):
    out = os.path.join(scratch, "counts")
    first = spark.createDataFrame([(1, 5), (2, 3)], SCHEMA)
    io.write_batch(first.limit(1), out, 0, ["item_id"])
    io.write_batch(first, out, 0, ["item_id"])
    io.write_batch(first, out, 0, ["item_id"])
    stored = spark.read.parquet(out)
    assert stored.count() == 2
    io.write_batch(spark.createDataFrame([(1, 9)], SCHEMA), out, 1, ["item_id"])
    latest = sorted(tuple(r) for r in io.read_latest_rows(spark, out, SCHEMA, ["item_id"]).collect())
    assert latest == [(1, 9), (2, 3)]


def test_newest_snapshot_is_read(spark, scratch):
    out = os.path.join(scratch, "ranking")
    io.write_batch(spark.createDataFrame([(1, 5), (2, 3)], SCHEMA), out, 0, ["item_id"])
    io.write_batch(spark.createDataFrame([(7, 8)], SCHEMA), out, 3, ["item_id"])
    assert [tuple(r) for r in io.read_latest_snapshot(spark, out, SCHEMA).collect()] == [(7, 8)]


def test_missing_outputs_read_as_empty(spark, scratch):
    assert io.read_latest_rows(spark, os.path.join(scratch, "none"), SCHEMA, ["item_id"]).count() == 0
    assert io.read_latest_snapshot(spark, os.path.join(scratch, "none"), SCHEMA).count() == 0


def test_compaction_keeps_answers_and_reads_only_newer_batches(spark, scratch):
    out = os.path.join(scratch, "counts")
    io.write_batch(spark.createDataFrame([(1, 5), (2, 3)], SCHEMA), out, 0, ["item_id"])
    io.write_batch(spark.createDataFrame([(1, 6)], SCHEMA), out, 1, ["item_id"])
    checkpoint = commit(scratch, 0, 1)
    assert io.compact(spark, out, SCHEMA, ["item_id"], checkpoint) == 1
    assert io.compact(spark, out, SCHEMA, ["item_id"], checkpoint) == 1
    io.write_batch(spark.createDataFrame([(2, 4), (3, 1)], SCHEMA), out, 2, ["item_id"])
    latest = sorted(tuple(r) for r in io.read_latest_rows(spark, out, SCHEMA, ["item_id"]).collect())
    assert latest == [(1, 6), (2, 4), (3, 1)]
    assert io.compact(spark, out, SCHEMA, ["item_id"], commit(scratch, 2)) == 2
    again = sorted(tuple(r) for r in io.read_latest_rows(spark, out, SCHEMA, ["item_id"]).collect())
    assert again == latest


def test_compaction_leaves_out_a_batch_that_stopped_half_way(spark, scratch):
    out = os.path.join(scratch, "counts")
    second = spark.createDataFrame([(2, 4), (3, 1)], SCHEMA)
    io.write_batch(spark.createDataFrame([(1, 5)], SCHEMA), out, 0, ["item_id"])
    io.write_batch(second.where("item_id = 2"), out, 1, ["item_id"])
    assert io.compact(spark, out, SCHEMA, ["item_id"], commit(scratch, 0)) == 0
    io.write_batch(second, out, 1, ["item_id"])
    latest = sorted(tuple(r) for r in io.read_latest_rows(spark, out, SCHEMA, ["item_id"]).collect())
    assert latest == [(1, 5), (2, 4), (3, 1)]


def test_an_interrupted_compaction_is_never_read(spark, scratch):
    out = os.path.join(scratch, "counts")
    rows = spark.createDataFrame([(1, 5), (2, 3)], SCHEMA)
    io.write_batch(rows, out, 0, ["item_id"])
    rows.limit(1).write.parquet(os.path.join(io.base_path(out), "upto-0-stopped"))
    assert io.compact(spark, out, SCHEMA, ["item_id"], commit(scratch, 0)) == 0
    assert io.read_latest_rows(spark, out, SCHEMA, ["item_id"]).count() == 2


def test_a_replayed_batch_looks_into_its_own_folder_only(spark, scratch, monkeypatch):
    out, seen = os.path.join(scratch, "counts"), []
    rows = spark.createDataFrame([(1, 5)], SCHEMA)
    io.write_batch(rows, out, 0, ["item_id"])
    looked = io.exists
    monkeypatch.setattr(io, "exists", lambda spark, path: seen.append(path) or looked(spark, path))
    io.write_batch(rows, out, 1, ["item_id"])
    io.write_batch(rows, out, 1, ["item_id"])
    assert set(seen) == {io.batch_path(out, 1)}
