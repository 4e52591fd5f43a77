"""Who is about to buy: shoppers' chances of a purchase in the next 30 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..operators.linear_fit import fit_linear
from ..session import cut_lineage

#: Days of activity that a shopper is judged by, and days ahead that are foretold.
SEEN_DAYS, AHEAD_DAYS = 60, 30
#: Counted actions; saves are carts and favourites.
COUNTED = {"clicks": [codes.CLICK], "saves": [codes.CART, codes.FAVOURITE], "purchases": [codes.PURCHASE]}


def _view(age: Column, view_age: int) -> Column:
    """What a shopper did in the days that end ``view_age`` days before the last one; null if nothing."""
    seen = age.between(view_age, view_age + SEEN_DAYS - 1)
    counts = [F.count_if(seen & F.col("action_type").isin(found)).alias(name) for name, found in COUNTED.items()]
    gap = F.min(F.when(seen, age)) - view_age
    return F.when(gap.isNotNull(), F.struct(*counts, gap.alias("gap")))


def next_month_buyers(log: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """user_id, prob: the chance that a shopper active in the last 60 days buys in the next 30.

    A logistic regression on the logarithms of a shopper's clicks, saves, purchases
    and days since their last action learns from the view of 30 days ago, as it is
    known who has bought since. One grouping by shopper gives both views. Shoppers
    with equal counts are fitted as one weighted row. Days count as those of a leap
    year. The weights minimise mean log loss + ``penalty`` * |w|^2; without shoppers
    in the earlier view they are 0.
    """
    day = F.to_date(F.concat(F.lit("2000"), codes.day_of()), "yyyyMMdd")
    dated = log.select("user_id", "action_type", day.alias("day"))
    last = dated.agg(F.max("day")).first()[0]
    age = F.datediff(F.lit(last).cast("date"), "day")
    recent = dated.where(F.col("user_id").isNotNull() & (age < SEEN_DAYS + AHEAD_DAYS))
    bought = F.max((F.col("action_type").eqNullSafe(codes.PURCHASE) & (age < AHEAD_DAYS)).cast("double"))
    shoppers = cut_lineage(recent.groupBy("user_id").agg(_view(age, AHEAD_DAYS).alias("then"), _view(age, 0).alias("now"), bought.alias("label")))
    known = shoppers.where("then IS NOT NULL").groupBy("then", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    names = [*COUNTED, "gap"]
    x = F.array(F.lit(1.0), *(F.log1p(F.col("then")[name]) for name in names))
    # The fitter halves its penalty.
    weights = fit_linear(known.select(x.alias("x"), "label", "weight"), 1 + len(names), reg=2 * penalty).weights.tolist()
    score = sum((w * F.log1p(F.col("now")[name]) for w, name in zip(weights[1:], names, strict=True)), F.lit(weights[0]))
    return shoppers.where("now IS NOT NULL").select("user_id", (1 / (1 + F.exp(-score))).alias("prob"))
