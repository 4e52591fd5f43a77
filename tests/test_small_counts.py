"""Bounds that hold for many small groups and for text with a line end behind it."""

from pyspark.sql import functions as F

from shopper_analytics.functions.codes import is_calendar_mmdd
from shopper_analytics.operators.sketches import approx_distinct


def test_distinct_counts_of_small_groups_are_within_15_percent(spark):
    rows = spark.range(20_000).select(F.col("id").alias("seller_id"), F.explode(F.sequence(F.lit(0), 1 + F.col("id") % 5)).alias("n"))
    rows = rows.withColumn("user_id", F.xxhash64("seller_id", "n"))
    estimates = approx_distinct(rows, ["seller_id"], "user_id", "buyers").withColumn("exact", 2 + F.col("seller_id") % 5)
    assert estimates.where(F.abs(F.col("buyers") - F.col("exact")) > 0.15 * F.col("exact")).count() == 0


def test_a_day_with_a_line_end_is_no_day(spark):
    days = spark.createDataFrame([("1111",), ("1111\n",), ("0229",), ("0230",)], "day string")
    assert [r[0] for r in days.select(is_calendar_mmdd(F.col("day"))).collect()] == [True, False, True, False]
