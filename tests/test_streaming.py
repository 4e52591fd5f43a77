"""Streaming jobs reach the batch answer across several batches and a restart."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shopper_analytics import schemas
from shopper_analytics.plans import activity, demographics, delivery, features, popularity
from shopper_analytics.sources import tables
from shopper_analytics.streaming import io
from shopper_analytics.streaming import jobs as sj

from .conftest import normalise

CHUNKS = 4


def stage_chunks(df, scratch, name):
    """Write ``df`` as CHUNKS single-file parts; returns their paths."""
    keyed = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(CHUNKS)))
    paths = []
    for i in range(CHUNKS):
        out = os.path.join(scratch, f"stage-{name}-{i}")
        keyed.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return paths


def deliver(paths, folder, tag=""):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        shutil.copy(p, os.path.join(folder, f"part-{tag}{os.path.basename(os.path.dirname(p))}.parquet"))


def run_in_two_rounds(spark, scratch, chunks, schema, start, read):
    """Deliver half the files, run, stop; deliver the rest, restart from the checkpoint."""
    inbox = os.path.join(scratch, "inbox")
    checkpoint = os.path.join(scratch, "checkpoint")
    output = os.path.join(scratch, "output")
    for part in (chunks[:2], chunks[2:]):
        deliver(part, inbox)
        stream = io.stream_files(spark, inbox, schema, max_files_per_trigger=1)
        sj.run_to_end(start(stream, checkpoint, output))
    return read(spark, output)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    path = f"{data_root}/odd"
    return tables.user_log(spark, path), tables.user_info(spark, path), path


def same(a, b):
    assert a.columns == b.columns
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_item_popularity_stream(spark, scratch, odd):
    log, _, _ = odd
    chunks = stage_chunks(log, scratch, "log")
    got = run_in_two_rounds(spark, scratch, chunks, schemas.USER_LOG, sj.start_item_popularity, sj.read_item_popularity)
    same(got, popularity.item_popularity(log))


def test_top_items_stream(spark, scratch, odd):
    log, _, _ = odd
    chunks = stage_chunks(log, scratch, "log")
    got = run_in_two_rounds(spark, scratch, chunks, schemas.USER_LOG, sj.start_top_items, sj.read_top_items)
    same(got, popularity.top_items(log))


def test_young_sellers_stream(spark, scratch, odd):
    log, info, _ = odd
    chunks = stage_chunks(log, scratch, "log")

    def start(stream, checkpoint, output):
        return sj.start_top_sellers_young(stream, info, checkpoint, output)

    got = run_in_two_rounds(spark, scratch, chunks, schemas.USER_LOG, start, sj.read_top_sellers)
    same(got, popularity.top_sellers_young(log, info))


def test_young_sellers_stream_with_one_very_busy_shopper(spark, scratch, odd):
    log, info, _ = odd
    busy = log.withColumn("user_id", F.when(F.pmod(F.xxhash64("item_id"), F.lit(3)) == 0, info.where("age_range = 2").first()["user_id"]).otherwise(F.col("user_id")))
    chunks = stage_chunks(busy, scratch, "log")

    def start(stream, checkpoint, output):
        return sj.start_top_sellers_young(stream, info, checkpoint, output)

    got = run_in_two_rounds(spark, scratch, chunks, schemas.USER_LOG, start, sj.read_top_sellers)
    same(got, popularity.top_sellers_young(busy, info))


def test_gender_share_stream_counts_each_buyer_once(spark, scratch, odd):
    log, info, _ = odd
    chunks = stage_chunks(log, scratch, "log")

    def start(stream, checkpoint, output):
        return sj.start_buyer_gender_share(stream, info, checkpoint, output)

    got = run_in_two_rounds(spark, scratch, chunks, schemas.USER_LOG, start, sj.read_gender_shares)
    same(got, demographics.buyer_gender_share(log, info))


def test_daily_seller_stream_revises_days_for_late_rows(spark, scratch, odd):
    log, _, _ = odd
    chunks = stage_chunks(log, scratch, "log")
    got = run_in_two_rounds(
        spark, scratch, chunks, schemas.USER_LOG, sj.start_daily_seller_engagements, sj.read_daily_seller_engagements
    )
    same(got, activity.daily_seller_engagements(log))


def test_pair_counts_stream(spark, scratch, odd):
    log, _, _ = odd
    chunks = stage_chunks(log, scratch, "log")
    got = run_in_two_rounds(
        spark, scratch, chunks, schemas.USER_LOG, sj.start_pair_action_counts, sj.read_pair_action_counts
    )
    same(got, features.pair_action_counts(log))


def test_seller_conversion_stream_counts_a_later_buyer_as_one_visitor(spark, scratch, odd):
    log, _, _ = odd
    # Clicks come in the first batches and purchases in the last, after a restart.
    by_action = log.withColumn("late", F.coalesce(F.col("action_type") == 2, F.lit(False)))
    chunks = stage_chunks(by_action.where("NOT late").drop("late"), scratch, "clicks")[:2]
    chunks += stage_chunks(by_action.where("late").drop("late"), scratch, "purchases")
    got = run_in_two_rounds(spark, scratch, chunks, schemas.USER_LOG, sj.start_seller_conversion, sj.read_seller_conversion)
    delivered = spark.read.schema(schemas.USER_LOG).parquet(*chunks)
    same(got, activity.seller_conversion(delivered))


def test_ingest_stream_loads_each_line_once_even_when_delivered_again(spark, scratch, odd):
    _, _, path = odd
    raw = tables.raw_lines(spark, path)
    chunks = stage_chunks(raw, scratch, "raw")
    inbox = os.path.join(scratch, "inbox")
    checkpoint = os.path.join(scratch, "checkpoint")
    table = os.path.join(scratch, "actions")
    quarantine = os.path.join(scratch, "quarantine")
    rounds = [(chunks[:2], ""), (chunks[2:] + chunks[:1], "again-")]
    for part, tag in rounds:
        deliver(part, inbox, tag)
        stream = io.stream_files(spark, inbox, schemas.RAW_LINES, max_files_per_trigger=1)
        sj.run_to_end(sj.start_ingest_log_lines(stream, checkpoint, table, quarantine))
    same(sj.read_ingested(spark, table), delivery.good_log_rows(raw))
    same(sj.read_quarantined(spark, quarantine), delivery.quarantine_log_lines(raw))


def test_sink_failure_mid_batch_then_restart_counts_each_row_once(spark, scratch, odd, monkeypatch):
    log, _, _ = odd
    chunks = stage_chunks(log, scratch, "log")
    inbox = os.path.join(scratch, "inbox")
    checkpoint = os.path.join(scratch, "checkpoint")
    output = os.path.join(scratch, "output")
    real_write = io.write_batch
    calls = {"n": 0}

    def half_then_fail(df, path, batch_id, keys):
        calls["n"] += 1
        if calls["n"] == 2:
            # made-up crash: store part of the batch, then stop before the batch commits
            real_write(df.limit(max(1, df.count() // 2)), path, batch_id, keys)
            raise RuntimeError("simulated executor loss during the sink write")
        real_write(df, path, batch_id, keys)

    deliver(chunks[:2], inbox)
    monkeypatch.setattr(io, "write_batch", half_then_fail)
    with pytest.raises(Exception):
        sj.run_to_end(sj.start_item_popularity(io.stream_files(spark, inbox, schemas.USER_LOG, max_files_per_trigger=1), checkpoint, output))
    monkeypatch.setattr(io, "write_batch", real_write)
    sj.run_to_end(sj.start_item_popularity(io.stream_files(spark, inbox, schemas.USER_LOG, max_files_per_trigger=1), checkpoint, output))
    deliver(chunks[2:], inbox)
    sj.run_to_end(sj.start_item_popularity(io.stream_files(spark, inbox, schemas.USER_LOG, max_files_per_trigger=1), checkpoint, output))
    same(sj.read_item_popularity(spark, output), popularity.item_popularity(log))
