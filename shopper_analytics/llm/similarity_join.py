"""Similarity join on word shingles with adaptive multi-match prefixes.

Two documents link when their shingle sets have a Jaccard similarity of at least
a threshold. All sets are put in one order, rare shingles first. If two sets link,
their prefixes of a certain length share a shingle, and prefixes that are
m - 1 shingles longer share m (``prefix_of``). Where short prefixes hold frequent
shingles and promise many candidates, a document takes a longer prefix and asks
for more matches.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .components import connected_components
from .shingles import packed, shingle_set, unpacked
from .storage import in_slices, join_narrow, return_memory, written

#: Longest list of frequent shingles; it decides the order only, so that any length gives the same links.
FREQUENT = 100_000
#: Most matches that a prefix asks for, and what checking a candidate costs against looking up a shingle.
MOST_MATCHES, CHECK_COST = 8, 20
#: Members that are compared at once; of larger groups, pairs of blocks are compared, each under a key of its own.
GROUP_ROWS = 2000


def _frequent(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a slice hold, with their number."""
    for batch in in_slices(batches, 2000):
        sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
        found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        several = n >= 3
        yield pa.record_batch({"shingle": found[several].view(np.int64), "n": n[several]})


class ShingleOrder:
    """Puts shingles in the common order: rare ones by hash, then frequent ones by rising frequency."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        order = np.argsort(frequent)
        self.frequent, self.counts = frequent[order], counts[order]

    def sort(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The set in order, and the estimated number of documents that hold each."""
        if not len(self.frequent):
            return shingles, np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
        common = self.frequent[at] == shingles
        often = at[common][np.lexsort((shingles[common], self.counts[at[common]]))]
        return np.concatenate([shingles[~common], self.frequent[often]]), np.concatenate([np.ones((~common).sum()), self.counts[often]])


def prefix_of(shingles: np.ndarray, order: ShingleOrder, percent: int) -> tuple[np.ndarray, int]:
    """The prefix to look up and the matches that it asks for.

    A set of n needs at least ``percent`` % of n in common with any set it links
    to. Leaving out all but m - 1 of so many at the end leaves a prefix with at
    least m matches. Of the prefixes' holders, at most their sum / m can match m
    times; m keeps the cost of lookups and checks lowest.
    """
    ordered, holders = order.sort(shingles)
    n = len(shingles)
    common = -(-percent * n // 100)
    matches = np.arange(1, min(MOST_MATCHES, common) + 1)
    lookups = np.cumsum(holders)[n - common + matches - 1]
    best = int(matches[np.argmin(lookups + CHECK_COST * lookups / matches)])
    return ordered[: n - common + best], best


def _signatures(batches: Iterator[pa.RecordBatch], order: ShingleOrder, words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        digests, sizes, needs, prefixes = [], [], [], []
        for text in batch["text"].to_pylist():
            shingles = shingle_set(text, words)
            prefix, need = prefix_of(shingles, order, percent) if len(shingles) else (shingles, 0)
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            needs.append(need)
            prefixes.append(prefix.view(np.int64))
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes]))
        )
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "digest": pa.array(digests, pa.binary()), "n_shingles": pa.array(sizes, pa.int64()),
            "need": pa.array(needs, pa.int32()), "prefix": lists,
        })


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = [packed(shingle_set(text, words)) for text in batch["text"].to_pylist()]
        yield pa.record_batch({"group": batch["group"], "doc_id": batch["doc_id"], "asks": batch["asks"], "shingles": pa.array(sets, pa.binary())})


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each ``group``, which come one after another."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["group"] != row["group"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows
    del rows
    return_memory()


def overlaps(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many values each of ``some`` sets shares with each of the ``others``."""
    if len(some) * len(others) <= 16:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in others] for a in some], np.float32)
    values, inverse, counts = np.unique(np.concatenate([*some, *others]), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    total = np.zeros((len(some), len(others)), np.float32)
    rows = np.repeat(np.arange(len(some) + len(others)), [len(s) for s in [*some, *others]])
    repeated = counts[inverse] > 1
    rows, columns = rows[repeated], shared[inverse[repeated]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = 2048
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [first, first + width]))
        held = np.zeros((len(some) + len(others), width), np.float32)
        held[rows[part], columns[part] - first] = 1
        total += held[: len(some)] @ held[len(some) :].T
    return total


def _partners(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members of a group that match one that ``asks``, or ask and are matched, often enough and in size.

    Of what two sets share, the prefixes hold all but the rest of the set whose
    prefix ends first. So a pair that links must match in its prefixes as often as
    the overlap that its sizes ask for, less the longer rest.

    Two documents that meet in several groups count in that of the smallest hub only.
    """
    for rows in _groups(batches):
        sizes, needs = np.array([r["n_shingles"] for r in rows]), np.array([r["need"] for r in rows])
        hubs, tokens = [np.array(r["hubs"], np.int64) for r in rows], [np.array(r["tokens"], np.int64) for r in rows]
        earlier = [t[h < r["hub"]] for h, t, r in zip(hubs, tokens, rows, strict=True)]
        rests = -(-percent * sizes // 100) - needs
        kept, asks = np.zeros(len(rows), bool), np.array([r["asks"] for r in rows])
        asking = np.flatnonzero(asks)
        for start in range(0, len(asking), 512):
            part = asking[start : start + 512]
            asked = -(-percent * (sizes[part, None] + sizes) // (100 + percent)) - np.maximum(rests[part, None], rests)
            fits = overlaps([tokens[i] for i in part], tokens) >= np.maximum(asked, np.minimum(needs[part, None], needs))
            fits &= 100 * np.minimum(sizes[part, None], sizes) >= percent * np.maximum(sizes[part, None], sizes)
            fits[np.arange(len(part)), part] = False
            if fits.any():
                fits &= overlaps([earlier[i] for i in part], earlier) == 0
            kept[part] |= fits.any(axis=1)
            kept |= fits.any(axis=0)
        if kept.any():
            ids = np.array([r["doc_id"] for r in rows])[kept]
            yield pa.record_batch({"group": pa.array([rows[0]["group"]] * len(ids), pa.string()), "doc_id": ids, "asks": asks[kept]})


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join a group's documents as all links of those that ``ask`` do, fewer than it has members.

    Documents that link to the first one are joined already and needn't be
    compared with each other. The rest are compared with all if they ask, else
    with those that ask.
    """
    for rows in _groups(batches):
        ids, sets = np.array([r["doc_id"] for r in rows]), [unpacked(r["shingles"]) for r in rows]
        sizes, asks, every = np.array([len(s) for s in sets]), np.array([r["asks"] for r in rows]), np.arange(len(rows))

        def linked(some: np.ndarray, others: np.ndarray, sets=sets, sizes=sizes) -> np.ndarray:
            shared = overlaps([sets[i] for i in some], [sets[i] for i in others]).astype(np.int64)
            return 100 * shared >= percent * (sizes[some, None] + sizes[others] - shared)

        to_first = linked(every[:1], every)[0]
        joined = np.where(to_first, 0, every)
        for rest, others in ((every[~to_first & asks], every), (every[~to_first & ~asks], every[1:][asks[1:]])):
            for start in range(0, len(rest) if len(others) else 0, 512):
                part = rest[start : start + 512]
                for i, row in zip(part, linked(part, others), strict=True):
                    classes = np.unique(joined[np.append(others[row], i)])
                    if len(classes) > 1:
                        joined[np.isin(joined, classes)] = classes[0]
        if (joined != np.arange(len(rows))).any():
            yield pa.record_batch({"a": ids[joined], "b": ids})


def _by_group(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group", "doc_id").mapInArrow(function, schema)


def _compare(rows: DataFrame, bodies: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` within each ``group`` of ``rows``, checked on whole sets."""
    partners = _by_group(rows, functools.partial(_partners, percent=percent), "group string, doc_id long, asks boolean")
    sets = join_narrow(bodies, partners, "doc_id").mapInArrow(functools.partial(_sets, words=words), "group string, doc_id long, asks boolean, shingles binary")
    return _by_group(sets, functools.partial(_links, percent=percent), "a long, b long")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "hub"), F.greatest(F.col(blocks), F.lit(1))).cast("int")


def _find_links(reps: DataFrame, bodies: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between documents of different sets, enough to join every class.

    The documents that hold a shingle in their prefixes meet in the group of one of
    them, the hub, which has the smallest id. Near copies share most shingles, so
    they meet in a few groups, not in one for each shingle.

    In a group of more than ``GROUP_ROWS``, every member is compared with the hub
    first. Those that link to it are joined and needn't meet each other, so a large
    group of near copies takes work in proportion to its size. Only what is left
    asks: its blocks meet each other and those of the joined members.
    """
    entries = reps.select("doc_id", F.explode("prefix").alias("token"))
    hubs = entries.groupBy("token").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("token", "hub")
    shared = entries.join(hubs, "token").groupBy("doc_id").agg(F.collect_list(F.struct("hub", "token")).alias("shared"))
    shared = shared.select("doc_id", F.col("shared.hub").alias("hubs"), F.col("shared.token").alias("tokens"))
    members = written(shared.join(reps.select("doc_id", "n_shingles", "need"), "doc_id").withColumn("hub", F.explode(F.array_distinct("hubs"))), "members")
    large = written(members.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("blocks")).where("blocks > 1"), "large-groups")

    in_large = join_narrow(members, large, "hub")
    is_hub = F.col("doc_id") == F.col("hub")
    block = F.explode(F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block("blocks"))))
    # No hub lies before this one, so members meet theirs even if they do so in another group as well.
    around_hub = in_large.withColumn("block", block).select(
        F.concat_ws(":", "hub", "block").alias("group"), "doc_id", "n_shingles", "need", is_hub.alias("asks"), F.lit(-(2**63)).alias("hub"), "hubs", "tokens"
    )
    to_hub = written(_compare(around_hub, bodies, words, percent).where("a <> b"), "links-to-hubs")

    joined = to_hub.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), F.lit(True).alias("joined"))
    marked = in_large.join(joined, ["hub", "doc_id"], "left").withColumn("asks", ~is_hub & F.col("joined").isNull()).select(*members.columns, "asks")
    blocks = [F.ceil(F.count_if(c) / GROUP_ROWS).cast("int").alias(name) for name, c in (("asking", F.col("asks")), ("quiet", ~F.col("asks")))]
    split = join_narrow(marked, marked.groupBy("hub").agg(*blocks).where("asking > 0"), "hub")
    small = join_narrow(members, large.select("hub"), "hub", "left_anti").selectExpr("*", "true AS asks", "1 AS asking", "0 AS quiet")
    # The asking blocks come first; each meets all, the others meet the asking ones.
    own = F.when(F.col("asks"), _block("asking")).otherwise(F.col("asking") + _block("quiet"))
    met = F.when(F.col("asks"), F.col("asking") + F.col("quiet")).otherwise(F.col("asking"))
    grouped = small.unionByName(split).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).select(
        F.concat_ws(":", "hub", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "doc_id", "n_shingles", "need", "asks", "hub", "hubs", "tokens"
    )
    return _compare(grouped, bodies, words, percent).unionByName(to_hub)


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the class of documents that links join.

    Words lie between ASCII white space, with A-Z in lower case. Documents with
    equal sets of shingles are joined by a digest and stand for each other; the
    others link if 100 * intersection >= ``percent`` * union, which is checked on
    the whole sets. ``component_id`` is the smallest id of the class. Shingles are
    compared by 48-bit hashes.

    Texts of fewer words than a shingle are one shingle. Null texts and texts
    without words have no shingles and link with nothing. Ids must be unique and
    not null. An empty table gives no rows.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    frequent = bodies.mapInArrow(functools.partial(_frequent, words=words), "shingle long, n long")
    top = frequent.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    order = ShingleOrder(top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64))
    signatures = written(
        bodies.mapInArrow(
            functools.partial(_signatures, order=order, words=words, percent=percent),
            "doc_id long, digest binary, n_shingles long, need int, prefix array<long>",
        ),
        "signatures",
    )
    filled = signatures.where("n_shingles > 0")
    equal = written(filled.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "equal-sets")
    later = filled.select("doc_id", "digest").join(equal, "digest").where("doc_id > first").select("doc_id", "first")
    copies = written(later, "copies")
    reps = join_narrow(filled, copies.select("doc_id"), "doc_id", "left_anti")
    classes = written(connected_components(_find_links(reps, bodies, words, percent)), "classes")
    first = signatures.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("node", F.coalesce("first", "doc_id"))
    return first.join(classes, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
