"""What shoppers buy within and across categories: brand moves and categories bought together."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..session import cut_lineage
from .activity import DAY_SQL


def _category_purchases(log: DataFrame) -> DataFrame:
    """Purchases of a shopper with a category and a readable day."""
    bought = log.where(codes.is_action(codes.PURCHASE) & F.col("user_id").isNotNull() & F.col("cat_id").isNotNull())
    return bought.select("user_id", "cat_id", "brand_id", codes.day_of().alias("day")).where("day IS NOT NULL")


def brand_switching(log: DataFrame) -> DataFrame:
    """cat_id, from_brand, to_brand, moves, share: which brand follows which at the next purchase.

    Within a category, each brand bought on one day is followed by each brand that
    the shopper buys on their next day with a purchase there. A shopper has at most
    366 days in a category, so finding the next one takes little memory; the brands
    of two days meet in a join, which splits a very active shopper's rows.
    """
    brands = _category_purchases(log).where("brand_id IS NOT NULL").distinct()
    days = brands.groupBy("user_id", "cat_id").agg(F.sort_array(F.collect_set("day")).alias("days")).where(F.size("days") > 1)
    steps = F.arrays_zip(F.expr("slice(days, 1, size(days) - 1)").alias("day"), F.expr("slice(days, 2, size(days) - 1)").alias("next_day"))
    steps = days.select("user_id", "cat_id", F.inline(steps))
    earlier = steps.join(brands, ["user_id", "cat_id", "day"]).select("user_id", "cat_id", F.col("next_day").alias("day"), F.col("brand_id").alias("from_brand"))
    moves = earlier.join(brands.withColumnRenamed("brand_id", "to_brand"), ["user_id", "cat_id", "day"])
    counts = moves.groupBy("cat_id", "from_brand", "to_brand").agg(F.count(F.lit(1)).alias("moves"))
    all_moves = F.sum("moves").over(Window.partitionBy("cat_id", "from_brand"))
    return counts.withColumn("share", F.col("moves") / all_moves)


def category_basket_rules(log: DataFrame, min_share: float = 0.001, min_baskets: int = 5) -> DataFrame:
    """antecedent, consequent, baskets, confidence, lift: categories that are bought on the same day.

    A basket holds a shopper's categories of one day. Sets in at least ``min_share``
    of all baskets and in ``min_baskets`` are found by FP-growth, which deals the
    baskets out by their frequent categories and merges equal beginnings.
    """
    baskets = _category_purchases(log).groupBy("user_id", "day").agg(F.collect_set("cat_id").alias("items"))
    baskets = cut_lineage(baskets.select("items"))
    n = baskets.count()
    needed = max(min_baskets, ceil(Fraction(str(min_share)) * n))
    if n < needed:
        return log.sparkSession.createDataFrame([], "antecedent string, consequent long, baskets long, confidence double, lift double")
    # Half a basket less, so that rounding can't ask for one more.
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n, minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_join(F.sort_array("antecedent").cast("array<string>"), ",").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("baskets"),
        "confidence", "lift",
    )


BRAND_SWITCHING_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, cat_id, brand_id, {DAY_SQL} AS day FROM user_log
                WHERE action_type = 2 AND user_id IS NOT NULL AND cat_id IS NOT NULL AND brand_id IS NOT NULL AND {DAY_SQL} IS NOT NULL),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY user_id, cat_id ORDER BY day) AS n FROM bought),
counts AS (SELECT a.cat_id, a.brand_id AS from_brand, b.brand_id AS to_brand, count(*) AS moves
           FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND a.cat_id = b.cat_id AND b.n = a.n + 1 GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY cat_id, from_brand) AS share FROM counts
"""
