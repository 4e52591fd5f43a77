"""Grouped counts, distinct rows and shares.

Counting aggregates run as partial (map-side) plus final hash aggregates, so
a hot key is pre-summed inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes


def popularity(log: DataFrame, key: str, count_unknown: bool = False) -> DataFrame:
    """Engagements per non-null ``key``; keys with only clicks are absent."""
    cond = codes.is_engagement_or_unknown() if count_unknown else codes.is_engagement()
    return (
        log.where(cond & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def popularity_with_zeros(log: DataFrame, key: str, count_unknown: bool = False) -> DataFrame:
    """Engagements per non-null ``key``, giving 0 to keys that only have clicks."""
    cond = codes.is_engagement_or_unknown() if count_unknown else codes.is_engagement()
    return (
        log.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_if(cond).alias("popularity"))
    )


def pair_action_counts(log: DataFrame) -> DataFrame:
    """Per (user_id, merchant_id): engagements and carts, purchases and favourites.

    One pass over the log: clicks and null actions are dropped in the scan,
    and the four counts come out of a single grouped aggregate.
    """
    a = F.col("action_type")
    return (
        log.where(codes.is_engagement())
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.count_if(a == codes.CART).alias("cart_count"),
            F.count_if(a == codes.PURCHASE).alias("buy_count"),
            F.count_if(a == codes.FAVOURITE).alias("collect_count"),
        )
    )


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; nulls compare equal."""
    return df.select(*cols).distinct()


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per value of ``col``, null being a value of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def share_of_total(
    counts: DataFrame,
    count_col: str,
    within: Sequence[str] = (),
    name: str = "proportion",
    digits: int = 4,
) -> DataFrame:
    """Each row's ``count_col`` over the sum of its group, rounded half up.

    With no ``within`` columns the total spans all rows; that unpartitioned
    window is meant for results grouped by a code list (a handful of rows).
    With ``within`` (e.g. ``seller_id``) the window is partitioned and scales.
    """
    w = Window.partitionBy(*within)
    total = "__total"
    return (
        counts.withColumn(total, F.sum(count_col).over(w))
        .withColumn(name, codes.round_half_up(count_col, total, digits))
        .drop(total)
    )


def merge_age_bands(code_counts: DataFrame, count_col: str = "buyers") -> DataFrame:
    """Roll counts per age code up into the seven labelled bands (7 and 8 merge)."""
    return (
        code_counts.withColumn("age_band", codes.age_band("age_range"))
        .where(F.col("age_band").isNotNull())
        .groupBy("age_band")
        .agg(F.sum(count_col).cast("long").alias(count_col))
    )
