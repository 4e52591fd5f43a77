"""Approximate jobs stay within their error bounds against exact answers."""

import pytest
from pyspark.sql import functions as F

from shopper_analytics import schemas
from shopper_analytics.functions import codes
from shopper_analytics.operators import sketches
from shopper_analytics.plans import approx, popularity
from shopper_analytics.sources import tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def log(request, spark, data_root):
    return tables.user_log(spark, f"{data_root}/{request.param}")


def relative_errors(estimates, exact, key, est_col):
    joined = estimates.join(exact, key, "full")
    assert joined.where(F.col(est_col).isNull() | F.col("exact").isNull()).count() == 0
    return joined.select((F.abs(F.col(est_col) - F.col("exact")) / F.col("exact")).alias("e")).agg(
        F.max("e"), F.avg("e")
    ).first()


def test_distinct_buyers_per_seller(log):
    exact = (
        log.where((F.col("action_type") == 2) & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    worst, mean = relative_errors(approx.approx_distinct_buyers_per_seller(log), exact, "seller_id", "buyers_estimate")
    assert worst <= 0.15 and mean <= 0.05


def test_repeated_rows_never_raise_the_estimate(log):
    once = approx.approx_distinct_buyers_per_seller(log)
    twice = approx.approx_distinct_buyers_per_seller(log.unionByName(log))
    diff = once.join(twice.withColumnRenamed("buyers_estimate", "b2"), "seller_id").where("buyers_estimate <> b2")
    assert diff.count() == 0


def test_distinct_users_per_day(log):
    exact = (
        log.withColumn("day", codes.day_of())
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    worst, mean = relative_errors(approx.approx_distinct_users_per_day(log), exact, "day", "users_estimate")
    assert worst <= 0.15 and mean <= 0.05


def test_popularity_quantiles_are_observed_values_of_the_right_rank(log):
    pops = sorted(r[0] for r in popularity.item_popularity(log).select("popularity").collect())
    n = len(pops)
    got = {r["quantile"]: r["popularity"] for r in approx.approx_item_popularity_quantiles(log).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, value in got.items():
        assert value in pops
        lo = pops.index(value) + 1
        hi = n - pops[::-1].index(value)
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_quantiles_of_no_items_are_empty(spark):
    empty = spark.createDataFrame([], schemas.USER_LOG)
    assert approx.approx_item_popularity_quantiles(empty).count() == 0


def test_heavy_items_list_every_heavy_item_and_no_light_one(log):
    counts = popularity.item_popularity(log)
    total = counts.agg(F.sum("popularity")).first()[0]
    heavy = approx.approx_heavy_items(log)
    got = {r["item_id"]: r["popularity_estimate"] for r in heavy.collect()}
    exact = {r["item_id"]: r["popularity"] for r in counts.collect()}
    must = {i for i, c in exact.items() if c >= 0.001 * total}
    assert must <= set(got)
    for item, estimate in got.items():
        assert exact[item] >= 0.0005 * total
        assert abs(estimate - exact[item]) <= 0.0001 * total


def test_misra_gries_candidates_with_tiny_summaries(spark):
    # 40 rows of value 1, 30 of value 2, and 30 values seen once: with k = 5
    # counters per task the summaries undercount, and the exact recount fixes it.
    rows = [(1,)] * 40 + [(2,)] * 30 + [(100 + i,) for i in range(30)]
    df = spark.createDataFrame(rows, "item_id long").repartition(3)
    got = {r["item_id"]: r["count"] for r in sketches.frequent_items(df, "item_id", 0.25, k=5).collect()}
    assert got == {1: 40, 2: 30}
