"""Sorting, top-k and ordinal ranks.

Ties are settled by the key ascending, so every ranking is repeatable. A
global top-k runs as a per-partition top-k merged in one small task
(``TakeOrderedAndProject``); ranks are numbered after the cut, over k rows.
A per-group top-k lets the optimizer insert a partial group limit before
the shuffle, so a hot group sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, key: str):
    return [F.col(metric).desc(), F.col(key).asc()]


def sort_by_popularity(counts: DataFrame, key: str, metric: str = "popularity") -> DataFrame:
    """Global order: ``metric`` descending, then ``key`` ascending."""
    return counts.orderBy(*_order(metric, key))


def top_k(df: DataFrame, key: str, metric: str = "popularity", k: int = 100) -> DataFrame:
    """At most k rows with the highest ``metric``; a tie at the cut goes to the smaller key."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*_order(metric, key)).limit(k)


def ordinal_rank(top: DataFrame, key: str, metric: str = "popularity") -> DataFrame:
    """Consecutive ranks from 1 over an already cut (small) result: rank, key, metric."""
    w = Window.orderBy(*_order(metric, key))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), key, metric)


def rank_top_k(df: DataFrame, key: str, metric: str = "popularity", k: int = 100) -> DataFrame:
    """Top-k by ``metric`` with consecutive ranks: rank, key, metric."""
    return ordinal_rank(top_k(df, key, metric, k), key, metric)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    key: str,
    metric: str = "popularity",
    k: int = 10,
) -> DataFrame:
    """Within each group, the k rows with the highest ``metric`` ranked from 1."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(metric, key))
    return (
        df.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(*groups, "rank", key, metric)
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence | None = None) -> DataFrame:
    """The first n rows; pass ``order_by`` (columns with nulls-first ordering) to make it repeatable."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
