"""Line deduplication against levelled, sorted runs of line hashes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .storage import in_slices, written


def line_key(line: bytes, least: int) -> bytes | None:
    """A 128-bit hash of the line without outer ASCII white space and with A-Z in lower case.

    None for lines of fewer than ``least`` code points, which always stay.
    """
    line = line.strip().lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode("utf-8", "replace")) < least:
        return None
    return xxhash.xxh3_128_digest(line)


def _document_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        ids, keys = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found = {line_key(line, least) for line in (text or b"").split(b"\n")} - {None}
            ids += [doc_id] * len(found)
            keys += sorted(found)
        yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})


def _without_dropped(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts, lines, dropped = [], [], []
        for text, keys in zip(batch["text"].to_pylist(), batch["keys"].to_pylist(), strict=True):
            all_lines = (text or b"").split(b"\n")
            kept = all_lines
            if keys:
                gone = set(keys)
                kept = [line for line in all_lines if line_key(line, least) not in gone]
            texts.append(b"\n".join(kept))
            lines.append(len(all_lines))
            dropped.append(len(all_lines) - len(kept))
        own = {"text": pa.array(texts, pa.binary()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        rest = {name: batch[name] for name in batch.schema.names if name not in ("text", "keys")}
        yield pa.record_batch(rest | own)


class LineRuns:
    """Runs of the line keys seen so far, each with the document that holds the key first.

    Runs are sorted tables on levels. A new run enters level 0; once a level has
    ``fan_in`` runs, they are merged into one run of the next level, so that n
    batches leave about log n runs to look through.
    """

    def __init__(self, fan_in: int = 3):
        self.fan_in, self.levels = fan_in, [[]]

    def all_runs(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return functools.reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the keys of a batch (``doc_id, key``) that no run has, each with its smallest document."""
        firsts = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        if (seen := self.all_runs()) is not None:
            firsts = firsts.join(seen, "key", "left_anti")
        self._put(written(firsts.sortWithinPartitions("key"), "line-run"), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            merged = functools.reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._put(written(merged.repartition("key").sortWithinPartitions("key"), "line-run"), level + 1)


def drop_repeated_lines(
    docs: DataFrame, least: int = 10, batches: int = 4, id_col: str = "doc_id", text_col: str = "text", carried: Column | None = None
) -> DataFrame:
    """Remove lines that an earlier document holds, keeping them in the smallest ``doc_id``.

    Lines are compared without outer ASCII white space and with A-Z in lower
    case; those of fewer than ``least`` code points stay. Documents are taken in
    ``batches`` of rising ids. A batch's keys are merge-anti-joined with the runs
    of earlier batches (``LineRuns``), merged ones among them, and what is new
    becomes a run, so a run holds each key once, with the document that keeps it.
    A line repeated within the document that keeps it stays as often as it stands
    there.

    Returns ``doc_id, text, n_lines, n_dropped`` per document; ``text`` joins the
    lines that stay. ``carried`` is a column to return with them under that name.
    Null and empty texts are one empty line. Ids must be unique and not null; of
    rows that share one, each loses the lines that any of them loses. An empty
    table gives no rows.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    lines = written(bodies.mapInArrow(functools.partial(_document_lines, least=least), "doc_id long, key binary"), "document-lines")
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    runs = LineRuns()
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    repeated = lines.join(runs.all_runs(), ["doc_id", "key"], "left_anti").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    if carried is not None:
        bodies = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), carried.alias("carried"))
    joined = bodies.join(repeated, "doc_id", "left")
    schema = joined.drop("text", "keys").selectExpr("*", "X'' AS text", "0L AS n_lines", "0L AS n_dropped").schema
    return joined.mapInArrow(functools.partial(_without_dropped, least=least), schema).withColumn("text", F.col("text").cast("string"))
