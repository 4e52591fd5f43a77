"""Exact top-k inner-product search with vector-approximation files."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import written

#: Vectors and queries in a block; a task compares one block of each at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Cells per dimension of the approximation.
CELLS = 16


def quantised(embedding: Column, scale: int = 64) -> Column:
    """The components as floor(scale * x); null if the vector or a component is null or not finite."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def _vector_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block: its exact vectors, and the file of cells that approximates them."""
    rows = rows.sort_values("vec_id")
    exact = np.stack(rows["vector"].to_list()).astype(np.float64)
    low, width = exact.min(axis=0), np.ptp(exact, axis=0) / CELLS
    cells = np.clip((exact - low) / np.where(width > 0, width, 1), 0, CELLS - 1).astype(np.uint8)
    return pd.DataFrame({
        "dims": [key[0]], "block": [key[1]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
        "vectors": [exact.tobytes()], "cells": [cells.tobytes()], "low": [low.tobytes()], "width": [width.tobytes()],
    })


def _query_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    queries = np.stack(rows["vector"].to_list()).astype(np.float64)
    return pd.DataFrame({
        "dims": [key[0]], "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "queries": [queries.tobytes()],
        "floors": [rows["floor"].to_numpy(np.float64).tobytes()],
    })


def nearest(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray, k: int
) -> list[tuple]:
    """``(query_id, vec_id, score)`` of each query's k best vectors in the block that reach its floor.

    A vector lies within half a cell's width of its cell's middle, which bounds
    its score from above. Exact vectors are read in the order of these bounds,
    until k scores or the floor are higher than the next bound.
    """
    middle = low + (cells + 0.5) * width
    reach = queries @ middle.T + (np.abs(queries) @ (width / 2 + 1e-6))[:, None]
    reach[query_ids[:, None] == ids] = -np.inf
    found = []
    for query, query_id, floor, bounds in zip(queries, query_ids, floors, reach, strict=True):
        step = min(len(ids), 8 * k)
        best = np.zeros(0, np.int64), np.zeros(0)
        unread = ~np.isneginf(bounds) & (bounds >= floor)
        while (left := np.flatnonzero(unread)).size:
            step = min(step, left.size)
            part = left[np.argpartition(-bounds[left], step - 1)[:step]]
            if len(best[0]) == k and bounds[part].max() < best[1][-1]:
                break
            unread[part] = False
            near, scores = np.concatenate([best[0], ids[part]]), np.concatenate([best[1], vectors[part] @ query])
            order = np.lexsort((near, -scores))[:k]
            best = near[order], scores[order]
            step *= 2
        found += [(int(query_id), int(i), int(s)) for i, s in zip(*best, strict=True) if s >= floor]
    return found


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            array = lambda name, kind, shape=-1, row=row: np.frombuffer(row[name], kind).reshape(shape)
            shape = (-1, row["dims"])
            found = nearest(
                array("queries", np.float64, shape), array("query_ids", np.int64), array("floors", np.float64), array("vectors", np.float64, shape), array("ids", np.int64),
                array("cells", np.uint8, shape), array("low", np.float64), array("width", np.float64), k,
            )
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.record_batch({name: pa.array(values, pa.int64()) for name, values in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def _visit(queries: DataFrame, files: DataFrame, blocks: range, query_blocks: int, k: int) -> DataFrame:
    """What the queries (``dims, vec_id, vector, floor``) find in these blocks of vectors, at most k rows a block."""
    parts = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))).select("dims", "part", "vec_id", "vector", "floor")
    parts = parts.groupBy("dims", "part").applyInPandas(_query_block, "dims int, query_ids binary, queries binary, floors binary")
    visits = parts.withColumn("block", F.explode(F.sequence(F.lit(blocks.start), F.lit(blocks.stop - 1))))
    visits = visits.repartition(len(blocks) * query_blocks, "block", F.xxhash64("query_ids"))
    return visits.join(files, ["dims", "block"]).mapInArrow(functools.partial(_search, k=k), "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: ``query_id, rank, vec_id, score``.

    Queries are the rows where ``is_query`` (of ``vec_id``) holds, candidates all
    rows but those with the query's own id. Components are compared as whole
    numbers (``quantised``), so scores are exact below 2**53. Ties go to the
    smaller id.

    Vectors are dealt into blocks by a hash, and every block of queries visits every
    block of vectors of the same length. Of b blocks, the queries visit the square
    root of b first. Their kth best score there is the floor for all other blocks,
    which read and return only what reaches it: about k times the square root of b
    rows a query, not k times b.

    Vectors that are null, empty or hold null or non-finite components take no
    part. Fewer than k candidates are all returned. A repeated row is a candidate,
    or asks, as often as it occurs. No queries give no rows.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), quantised(F.col(vector_col)).alias("vector")).where("vec_id is not null and vector is not null")
    usable = written(usable.withColumn("dims", F.size("vector")).withColumn("is_query", is_query), "vectors")
    n, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    numbered = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    files = written(
        numbered.select("dims", "block", "vec_id", "vector").groupBy("dims", "block").applyInPandas(
            _vector_block, "dims int, block int, ids binary, vectors binary, cells binary, low binary, width binary"
        ),
        "approximation-files",
    )
    queries, first = usable.where("is_query"), math.isqrt(blocks - 1) + 1
    none = F.lit(float("-inf"))
    found = _best(_visit(queries.withColumn("floor", none), files, range(first), query_blocks, k), k)
    if first == blocks:
        return found
    found = written(found, "first-found")
    floors = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    raised = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", none))
    return _best(found.drop("rank").unionByName(_visit(raised, files, range(first, blocks), query_blocks, k)), k)
