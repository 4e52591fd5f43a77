"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import written

MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source that are rounded in one sequence; more are dealt into several.
ROUNDED_TOGETHER = 2000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """``source, docs, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``MOST_COPIES`` times its
    source's size; what is left over goes to the others by weight. In the end
    every target is the smaller of its limit and weight times one common level,
    which running sums over the sources in the order of limit / weight find.
    """
    per_source = written(sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size")), "source-sizes")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = (MOST_COPIES * F.col("source_size")).cast("double")
    weighted = per_source.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    # The first source whose limit is not reached sets the level of all that follow it.
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(whole)["level"]
    target = F.least("limit", F.coalesce(free * F.col("weight"), F.col("limit")))
    return levels.select("source", "docs", "source_size", target.alias("target"))


def _copies(tilt: Column, size: Column, mean: Column) -> Column:
    """Expected copies: the even choice of 0 to ``MOST_COPIES`` tilted by exp(tilt * size / mean)."""
    return MOST_COPIES / (1 + F.exp(-tilt * size / mean))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-9, max_steps: int = 100) -> DataFrame:
    """``source, tilt``: the dual variables at which expected words meet every source's target.

    Newton steps on the convex dual. Documents of one source and size have the
    same rate, so the steps run over counts by source and size. From tilt 0 the
    steps approach the solution from one side and need no line search. Sources
    whose target is 0 or their limit have no finite solution and get no row.
    """
    spark = sizes.sparkSession
    finite = (F.col("target") > 0) & (F.col("target") < MOST_COPIES * F.col("source_size") * (1 - 1e-12))
    ends = targets.where(finite).withColumn("mean", F.col("source_size") / F.col("docs"))
    cells = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).alias("c")
    cells = written(
        cells.join(ends.alias("t"), F.expr("c.source <=> t.source")).select("c.source", "size", "n", "mean", "target"), "size-counts"
    )
    tilts = cells.groupBy("source").agg(F.lit(0.0).alias("tilt"))
    for _ in range(max_steps):
        rate = _copies(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.sum(F.col("n") * F.col("size") * rate)
        slope = F.sum(F.col("n") * F.col("size") * F.col("size") / F.col("mean") * rate * (1 - rate / MOST_COPIES))
        step = (
            cells.alias("c").join(tilts.alias("t"), F.expr("c.source <=> t.source"))
            .groupBy("c.source").agg(F.first("tilt").alias("tilt"), F.first("target").alias("target"), words.alias("words"), slope.alias("slope"))
        )
        gap = F.col("target") - F.col("words")
        tilts = written(
            step.select("source", (F.col("tilt") + F.when(F.col("slope") > 0, gap / F.col("slope")).otherwise(0.0)).alias("tilt"), (F.abs(gap) / F.col("target")).alias("off")),
            "tilts",
        )
        off = tilts.agg(F.max("off")).first()[0]
        if off is None or off <= tolerance:
            return tilts.select("source", "tilt")
    raise RuntimeError(f"targets not met to {tolerance} after {max_steps} Newton steps; still off by {off}")


def _round_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn rates into whole copies, handing each document's rounding error on to the next.

    Rows come by group and falling size, so that a group's last, smallest
    documents settle what is left of its error.
    """
    group, owed = None, 0.0
    for rows in batches:
        copies = np.zeros(len(rows), np.int64)
        keys = rows["group"].to_numpy()
        for i, (key, size, rate) in enumerate(zip(keys, rows["size"].to_numpy(), rows["rate"].to_numpy(), strict=True)):
            if key != group:
                group, owed = key, 0.0
            if size:
                owed += rate * size
                copies[i] = min(max(int(owed / size + 0.5), 0), MOST_COPIES)
                owed -= float(copies[i] * size)
        yield rows.drop(columns="group").assign(copies=copies)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix that meets every source's target.

    Documents' rates are the closest to an even choice, in relative entropy,
    that give each source its target of words (``source_targets``); they depend
    on the source and the document's size alone. Rates are then rounded to 0, 1
    or 2 copies. A large source is rounded in many groups at once.

    Returns ``doc_id, source, size, source_size, target, rate, copies, taken``,
    where ``taken`` is size times copies. Null and empty texts have size 0 and
    no copies. Null is a source of its own. Repeated rows count each. Reruns
    give the same mix. An empty table gives no rows.
    """
    sizes = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "document-sizes"
    )
    targets = written(source_targets(sizes, weights, share), "targets")
    tilts = balanced_tilts(sizes, targets)
    known = targets.alias("t").join(tilts.alias("b"), F.expr("t.source <=> b.source"), "left").select("t.*", "tilt")
    rated = sizes.alias("s").join(known.alias("k"), F.expr("s.source <=> k.source")).select(
        "doc_id", "s.source", "size", "source_size", "target", "docs", "tilt"
    )
    mean = F.col("source_size") / F.col("docs")
    rate = F.when(F.col("size") == 0, 0.0).when(F.col("tilt").isNotNull(), _copies(F.col("tilt"), F.col("size"), mean))
    rate = rate.when(F.col("target") > 0, float(MOST_COPIES)).otherwise(0.0)
    mixed = F.xxhash64("doc_id", "size")
    part = F.pmod(mixed, F.ceil(F.col("docs") / ROUNDED_TOGETHER))
    dealt = rated.select(
        "doc_id", "source", "size", "source_size", "target", rate.alias("rate"),
        F.concat_ws(":", part.cast("string"), F.col("source").isNull().cast("string"), "source").alias("group"),
    )
    dealt = dealt.repartition("group").sortWithinPartitions("group", F.desc("size"), F.xxhash64("doc_id"), "doc_id")
    schema = dealt.drop("group").schema.add("copies", "long")
    return dealt.mapInPandas(_round_copies, schema).withColumn("taken", F.col("size") * F.col("copies"))
