"""Bounded-memory summaries: distinct counts, quantiles and frequent items.

Distinct counts use Spark's HyperLogLog sketches and quantiles its
Greenwald-Khanna aggregate; both merge partial sketches across tasks. For
frequent items each task keeps a Misra-Gries summary of at most k counters
(merging every Arrow batch into it), so memory per task is bounded by k
whatever the data, and the few candidates it yields are recounted exactly.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-partition summary below travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, group: list[str], col: str, name: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct non-null ``col`` per group, from HyperLogLog sketches of 2**``lg_k`` buckets.

    Sketches of small groups list their values, so that small counts are exact.
    """
    return df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(name))


def approx_quantiles(df: DataFrame, col: str, quantiles, accuracy: int = 10_000) -> DataFrame:
    """quantile, value rows: values of ``col`` whose rank is within len/accuracy of q * len.

    No rows when ``df`` is empty.
    """
    qs = [float(q) for q in quantiles]
    values = df.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return (
        values.where(F.col("v").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("quantile"), F.col("value").alias(col))
    )


def _misra_gries(key: str, k: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({key: summary.index.astype("int64"), "count": summary.to_numpy().astype("int64")})

    return run


def frequent_items(df: DataFrame, key: str, share: float, k: int = 20_000) -> DataFrame:
    """key, count for every value holding at least ``share`` of the non-null rows, exactly counted.

    Pass 1: per task a Misra-Gries summary of at most k counters, which
    undercounts any value by at most rows/(k+1); summed over tasks the
    undercount stays within total/(k+1). Values whose summed counter reaches
    (share - 1/(k+1)) * total are candidates: since the counters sum to at most
    total, there are at most 1/(share - 1/(k+1)) of them (about 1,053 for
    share 0.001), so the list is small by construction. Pass 2 counts just
    those values exactly.
    """
    if not 0 < share < 1 or share <= 1.0 / (k + 1):
        raise ValueError("share must lie in (1/(k+1), 1)")
    rows = df.select(key).where(F.col(key).isNotNull())
    total = rows.count()
    if total == 0:
        return rows.limit(0).select(key, F.lit(0).cast("long").alias("count"))
    floor = (share - 1.0 / (k + 1)) * total
    summaries = rows.mapInPandas(_misra_gries(key, k), f"{key} long, count long")
    merged = summaries.groupBy(key).agg(F.sum("count").alias("count"))
    candidates = [r[0] for r in merged.where(F.col("count") >= floor).select(key).collect()]
    exact = rows.where(F.col(key).isin(candidates)).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return exact.where(F.col("count") >= share * total)
