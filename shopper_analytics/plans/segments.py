"""Segments of shoppers with similar activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..operators.clustering import k_means
from ..session import cut_lineage

COUNTED = {"clicks": codes.CLICK, "carts": codes.CART, "purchases": codes.PURCHASE, "favourites": codes.FAVOURITE}


def shopper_segments(log: DataFrame, k: int = 5) -> DataFrame:
    """user_id, clicks, carts, purchases, favourites, segment (1 to at most k) of every shopper.

    A shopper is the point of log(1 + count) of the four actions. K-means runs on
    the distinct points, weighted by their shoppers, which are far fewer. Segments
    are numbered by rising activity. Shoppers with equal counts share a segment.
    """
    counts = [F.count_if(F.col("action_type") == code).alias(name) for name, code in COUNTED.items()]
    shoppers = cut_lineage(log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*counts))
    points = shoppers.groupBy(*COUNTED).agg(F.count(F.lit(1)).alias("weight"))
    point = F.array(*(F.log1p(name) for name in COUNTED))
    centers = k_means(cut_lineage(points.select(point.alias("x"), "weight")), k)
    centers = sorted(centers.tolist(), key=sum)
    distances = F.array(*(sum((F.log1p(name) - at) ** 2 for name, at in zip(COUNTED, center)) for center in centers))
    segment = F.array_position(distances, F.array_min(distances)).cast("int") if centers else F.lit(None).cast("int")
    return shoppers.withColumn("segment", segment)
