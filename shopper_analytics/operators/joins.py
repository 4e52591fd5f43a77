"""Equi-joins between the action log, the profiles and the labelled pairs.

None forces a broadcast: profiles and pairs grow with the shoppers, so the
join strategy is left to the optimizer and to adaptive execution, which
broadcasts a side only once its measured size is under the session's
threshold and splits skewed partitions of a hot shopper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codes


def join_log_profiles(log: DataFrame, info: DataFrame) -> DataFrame:
    """Every action paired with every profile row of its shopper (inner join on user_id).

    A shopper with k profile rows has each action k times; shoppers without a
    profile drop out.
    """
    joined = log.join(info.select("user_id", "age_range", "gender"), "user_id", "inner")
    return joined.select(*schemas.LOG_COLUMNS, "age_range", "gender")


def buyers(log: DataFrame) -> DataFrame:
    """Distinct shoppers with at least one purchase."""
    return (
        log.where(F.col("action_type") == codes.PURCHASE)
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def buyer_profiles(log: DataFrame, info: DataFrame, attrs: Sequence[str] = ("age_range", "gender")) -> DataFrame:
    """Distinct (user_id, *attrs) profile rows of shoppers who bought anything.

    A semi join keeps profiles of buyers without multiplying them by the
    buyer's purchases; ``distinct`` then collapses exact repeats (nulls equal)
    while conflicting profiles stay one row each.
    """
    cols = ["user_id", *attrs]
    return info.select(*cols).join(buyers(log), "user_id", "left_semi").distinct()


def attach_profile(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Add age_range and gender; pairs whose shopper has no profile are kept once."""
    return pairs.join(info.select("user_id", "age_range", "gender"), "user_id", "left")


def attach_pair_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add per shopper-merchant counts on the two-column key; pairs with no actions stay."""
    return pairs.join(counts, ["user_id", "merchant_id"], "left")


LOG_WITH_PROFILES_SQL = """
SELECT l.user_id, l.item_id, l.cat_id, l.seller_id, l.brand_id, l.time_stamp, l.action_type, i.age_range, i.gender
FROM user_log l JOIN user_info i ON l.user_id = i.user_id
"""
