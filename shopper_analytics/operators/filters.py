"""Projections and row filters over the action log and the profiles.

All are column expressions, so Catalyst pushes them into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes


def project_actions(log: DataFrame) -> DataFrame:
    """Shopper, merchant and action only; ``seller_id`` is the pair tables' ``merchant_id``."""
    return log.select("user_id", F.col("seller_id").alias("merchant_id"), "action_type")


def filter_engagements(log: DataFrame, count_unknown: bool = False) -> DataFrame:
    """Drop clicks. With ``count_unknown`` rows whose action is null stay as engagements."""
    cond = codes.is_engagement_or_unknown() if count_unknown else codes.is_engagement()
    return log.where(cond)


def filter_action(log: DataFrame, action: int) -> DataFrame:
    """Rows of one action code, e.g. ``codes.PURCHASE``."""
    return log.where(F.col("action_type") == action)


def filter_age_cohort(info: DataFrame, ages: Iterable[int] = codes.YOUNG_AGE_CODES) -> DataFrame:
    """Profiles whose age code is in ``ages`` (by default the young codes 1 to 3)."""
    return info.where(F.col("age_range").isin(*list(ages)))


def filter_known_gender(info: DataFrame) -> DataFrame:
    return info.where(codes.is_known_gender())


def filter_known_age(info: DataFrame) -> DataFrame:
    """Profiles with an age code from 1 to 8; 0, null, 9 or 12 are unknown."""
    return info.where(codes.is_known_age())


def fill_missing(df: DataFrame, cols: Iterable[str], value: int = 0) -> DataFrame:
    """Replace nulls in the named numeric columns only, so other nulls stay visible."""
    return df.fillna(value, subset=list(cols))
