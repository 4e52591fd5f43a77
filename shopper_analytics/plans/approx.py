"""Approximate answers that trade exactness for bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..operators import aggregates, sketches

POPULARITY_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_buyers_per_seller(log: DataFrame, lg_k: int = 12) -> DataFrame:
    """seller_id, buyers_estimate: estimated distinct shoppers with a purchase at each seller."""
    purchases = log.where((F.col("action_type") == codes.PURCHASE) & F.col("seller_id").isNotNull())
    return sketches.approx_distinct(purchases, ["seller_id"], "user_id", "buyers_estimate", lg_k)


def approx_distinct_users_per_day(log: DataFrame, lg_k: int = 12) -> DataFrame:
    """day, users_estimate: estimated distinct active shoppers per readable day."""
    days = log.withColumn("day", codes.day_of()).where(F.col("day").isNotNull())
    return sketches.approx_distinct(days, ["day"], "user_id", "users_estimate", lg_k)


def approx_item_popularity_quantiles(log: DataFrame, quantiles=POPULARITY_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """quantile, popularity over items with an engagement, without sorting all items."""
    counts = aggregates.popularity(log, "item_id")
    return sketches.approx_quantiles(counts, "popularity", quantiles, accuracy).select(
        "quantile", F.col("popularity").cast("long").alias("popularity")
    )


def approx_heavy_items(log: DataFrame, share: float = 0.001) -> DataFrame:
    """item_id, popularity_estimate for items holding at least ``share`` of all engagements."""
    engaged = log.where(codes.is_engagement() & F.col("item_id").isNotNull())
    return sketches.frequent_items(engaged, "item_id", share).select(
        "item_id", F.col("count").cast("double").alias("popularity_estimate")
    )
