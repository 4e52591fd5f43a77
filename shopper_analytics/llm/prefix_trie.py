"""Trie of the beginnings that conversations share, as balanced parentheses.

Conversations are sorted by what their turns say and dealt to shards. A shard
writes its part of the trie as parentheses, one pair a node, in which a node's
subtree lies between its two. Only the nodes on the way to a shard's first and
last conversation can go on in a neighbour; their counts are added up.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .storage import written

BLOCK = 64
NODE = {
    "node": pa.binary(), "shard": pa.int32(), "depth": pa.int64(), "parent": pa.binary(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(), "whole": pa.bool_(), "ends": pa.list_(pa.int64()),
}


class Parentheses:
    """A sequence of parentheses (True opens) with the least excess of each block and of pairs of blocks, upwards."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        blocks = 1 << (-(-len(opens) // BLOCK) - 1).bit_length()
        self.excess = np.full((blocks, BLOCK), len(opens) + 1)
        self.excess.ravel()[: len(opens)] = np.cumsum(np.where(opens, 1, -1))
        self.least = [self.excess.min(axis=1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where each parenthesis opened at ``at`` closes: the next place with an excess one lower."""
        return np.concatenate([self._find_close(part) for part in np.array_split(at, len(at) // 10_000 + 1)])

    def _find_close(self, at: np.ndarray) -> np.ndarray:
        target = self.excess.ravel()[at] - 1
        block = at // BLOCK
        here = (self.excess[block] == target[:, None]) & (np.arange(BLOCK) > at[:, None] % BLOCK)
        level = np.where(here.any(axis=1), 0, -1)
        node = block.copy()
        for height, least in enumerate(self.least[:-1]):  # up to the first later sibling that falls low enough
            open_ = level < 0
            beside = open_ & (node % 2 == 0)
            beside[beside] = least[node[beside] + 1] <= target[beside]
            node[beside] += 1
            level[beside] = height
            node[open_ & ~beside] //= 2
        for height in range(len(self.least) - 1, 0, -1):  # and down to its first block that does
            down = level == height
            node[down] *= 2
            node[down] += self.least[height - 1][node[down]] > target[down]
            level[down] = height - 1
        later = node != block
        here[later] = self.excess[node[later]] == target[later, None]
        return node * BLOCK + here.argmax(axis=1)


def _shared(path: list[bytes], other: list[bytes]) -> int:
    return next((i for i, (a, b) in enumerate(zip(path, other, strict=False)) if a != b), min(len(path), len(other)))


def _shard_nodes(shard: int, rows: list[dict]) -> pa.RecordBatch:
    """The nodes of sorted conversations; ``shared`` and ``shared_next`` turns are open before and after them."""
    shared, shared_next = rows[0]["shared"], rows[0]["shared_next"]
    names, depths, parents, above, runs, repeated, ends = [], [], [], [], [], [], []
    way: list[int] = []  # nodes from the root to the last conversation's end
    length, last = [0], []  # code points up to each of them, and its turns
    for row in rows:
        path = row["path"]
        same = _shared(path, last) if way else -1
        repeated.append(length[same] if way else 0)
        runs += [len(way) - same - 1, len(path) - same]
        del way[same + 1 :], length[max(same, 0) + 1 :]
        for depth in range(same + 1, len(path) + 1):
            parents.append(way[-1] if way else -1)
            above.append(length[-1] if depth else 0)
            names.append(hashlib.blake2b(names[way[-1]] + path[depth - 1], digest_size=16).digest() if depth else b"")
            depths.append(depth)
            way.append(len(names) - 1)
            if depth:
                length.append(length[-1] + row["chars"][depth - 1])
        ends.append(way[-1])
        last = path
    repeated[0] = sum(rows[0]["chars"][: max(shared, 0)])

    runs.append(len(way))
    signs = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    opened = np.flatnonzero(signs)
    closed = Parentheses(signs).find_close(opened)
    sits = np.cumsum(runs[:-1])[1::2]  # each conversation's place: behind its end's opening
    first, behind = np.searchsorted(sits, opened, "right"), np.searchsorted(sits, closed, "right")
    leaves = signs & ~np.append(signs[1:], True)
    leaves[sits[-1] - 1] &= shared_next < len(last)
    rank = np.append(0, np.cumsum(leaves))
    sums = np.append(0, np.cumsum(repeated))
    number = np.arange(len(names))
    again = first + (number > shared)  # a node saves nothing in the first conversation that has it
    parents, conv_ids = np.array(parents), np.array([row["conv_id"] for row in rows])
    least = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), np.stack([first, behind], axis=1).ravel())[::2]
    whole = number > shared
    whole[way[: shared_next + 1]] = False
    known = (parents >= 0) & whole[parents]
    members: dict[int, list[int]] = {}
    for node, conv_id in zip(ends, conv_ids.tolist(), strict=True):
        members.setdefault(node, []).append(conv_id)
    columns = {
        "node": names, "shard": [shard] * len(names), "depth": depths,
        "parent": [names[p] if p >= 0 and not k else None for p, k in zip(parents, known, strict=True)],
        "conv_id": least, "parent_conv_id": pa.array(least[parents], mask=~known), "n_convs": behind - first,
        "n_children": np.bincount(parents[(number > shared) & (parents >= 0)], minlength=len(names)), "n_leaves": rank[closed] - rank[opened],
        "saved": sums[behind] - sums[again] - (behind - again) * np.array(above), "whole": whole, "ends": [members.get(node) for node in range(len(names))],
    }
    return pa.record_batch({name: pa.array(column, NODE[name]) if not isinstance(column, pa.Array) else column for name, column in columns.items()})


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, group in itertools.groupby(rows, key=lambda row: row["shard"]):
        yield _shard_nodes(shard, list(group))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """The distinct beginnings of conversations and who shares them.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may name
    further ``conv_id``, which have no turns. A node is a sequence of first turns
    (role and text) that some conversations, its members, begin with; the root is
    the empty one.

    Returns two tables. One row per node: ``node`` (its key), ``conv_id`` (smallest
    member), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, which
    includes itself) and ``saved``: code points that need not be read again if
    each text of the subtree is read once, not once for each member. And the
    members that end at a node: ``node, part, ends``, lists of rising ``conv_id``
    to be joined in order of ``part``.

    Turns are taken by ``turn``, null first, ties by a digest. Null roles and
    texts are empty. Repeated rows are repeated turns. Rows without ``conv_id`` are
    left out. Empty tables give no rows. The digests of one conversation's turns
    (some 40 bytes each) must fit into a task's memory, and about ``shard_turns``
    turns of a shard.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256)), 1, 16)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", said.alias("said"), F.char_length(text).alias("chars"))
    paths = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paths = paths.select("conv_id", F.col("turns.said").alias("path"), F.col("turns.chars").alias("chars"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left_anti")
        paths = paths.unionByName(silent.select("conv_id", F.array().cast("array<binary>").alias("path"), F.array().cast("array<int>").alias("chars")))
    paths = written(paths, "paths")
    shards = int(paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // shard_turns + 1
    dealt = written(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "sorted-paths")

    ends = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")  # a row per shard
    differ = F.array_position(F.zip_with("first", "before", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    shared = F.when(F.col("before").isNull(), -1).when(differ == 0, F.size("first")).otherwise(differ - 1).cast("int")
    ends = ends.withColumn("before", F.lag("last").over(order)).select("shard", shared.alias("shared"))
    ends = ends.withColumn("shared_next", F.coalesce(F.lead("shared").over(order), F.lit(-1)))
    rows = dealt.join(ends, "shard").repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    schema = "node binary, shard int, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, whole boolean, ends array<long>"
    parts = written(rows.mapInArrow(_nodes, schema), "trie-parts")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]
    cut = parts.where("NOT whole")
    merged = cut.groupBy("node", "depth", "parent").agg(F.min("shard").alias("shard"), F.min("conv_id").alias("conv_id"), *sums)
    # Looked up by shard too, so that a node with very many children is spread over its shards.
    above = cut.select("shard", "node").join(merged.select("node", F.col("conv_id").alias("above")), "node").withColumnRenamed("node", "parent")
    nodes = parts.where("whole").drop("whole", "ends").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    nodes = nodes.join(above, ["shard", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    members = parts.where("ends IS NOT NULL").select("node", F.col("shard").alias("part"), "ends")
    return nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"), members


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for node, group in itertools.groupby(rows, key=lambda row: row["node"]):
        found = hashlib.sha256()
        for number, row in enumerate(group):
            found.update(("," if number else "").encode() + ",".join(map(str, row["ends"])).encode())
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [found.hexdigest()]})


def member_digests(members: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the comma-joined conversations that end at each node, list by list."""
    rows = members.repartition("node").sortWithinPartitions("node", "part")
    return rows.mapInArrow(_digests, "node binary, ends_sha256 string")
