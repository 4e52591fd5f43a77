"""Purchases with every subtotal, for a sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from .activity import DAY_SQL
from .popularity import AGE_BAND_CASE_SQL

ALL, UNKNOWN = "all", "unknown"


def _known_or_unknown(values: str):
    return F.when(F.size(values) > 0, F.sort_array(values)).otherwise(F.array(F.lit(UNKNOWN)))


def purchase_cube(log: DataFrame, info: DataFrame) -> DataFrame:
    """month, category, gender, age_band, purchases, buyers for every combination and subtotal.

    ``all`` stands for every value, ``unknown`` for a missing one. A purchase counts
    once under each gender and age band that its shopper's profiles state.

    Purchases are counted per shopper, month and category first. With the subtotals
    of these two, each shopper is one row in every cell, so that buyers are plain
    counts. Shoppers with the same genders and bands are then summed up before
    their rows are repeated for each gender and band.
    """
    month, category = F.coalesce(F.substring(codes.day_of(), 1, 2), F.lit(UNKNOWN)), F.coalesce(F.col("cat_id").cast("string"), F.lit(UNKNOWN))
    bought = log.where(codes.is_action(codes.PURCHASE)).groupBy("user_id", month.alias("month"), category.alias("category")).agg(F.count(F.lit(1)).alias("purchases"))
    for name in ("month", "category"):
        bought = bought.withColumn(name, F.explode(F.array(F.lit(ALL), name)))
    cells = bought.groupBy("user_id", "month", "category").agg(F.sum("purchases").alias("purchases"))
    profiles = info.groupBy("user_id").agg(F.collect_set(codes.gender_label()).alias("genders"), F.collect_set(codes.age_band()).alias("bands"))
    known = cells.join(profiles, "user_id", "left").withColumns({name: _known_or_unknown(name) for name in ("genders", "bands")})
    groups = known.groupBy("month", "category", "genders", "bands").agg(F.sum("purchases").alias("purchases"), F.count("user_id").alias("buyers"))
    for name, values in (("gender", "genders"), ("age_band", "bands")):
        groups = groups.withColumn(name, F.explode(F.array_append(values, F.lit(ALL))))
    return groups.groupBy("month", "category", "gender", "age_band").agg(F.sum("purchases").alias("purchases"), F.sum("buyers").alias("buyers"))


PURCHASE_CUBE_SQL = f"""
WITH bought AS (SELECT row_number() OVER () AS n, user_id, coalesce(left({DAY_SQL}, 2), 'unknown') AS month,
                       coalesce(CAST(cat_id AS VARCHAR), 'unknown') AS category FROM user_log WHERE action_type = 2),
genders AS (SELECT DISTINCT user_id, CASE gender WHEN 0 THEN 'female' ELSE 'male' END AS gender FROM user_info WHERE gender IN (0, 1)),
bands AS (SELECT DISTINCT user_id, {AGE_BAND_CASE_SQL} AS age_band FROM user_info WHERE age_range BETWEEN 1 AND 8),
fits AS (SELECT n, b.user_id, month, category, coalesce(gender, 'unknown') AS gender, coalesce(age_band, 'unknown') AS age_band
         FROM bought b LEFT JOIN genders g ON b.user_id = g.user_id LEFT JOIN bands a ON b.user_id = a.user_id)
SELECT coalesce(month, 'all') AS month, coalesce(category, 'all') AS category, coalesce(gender, 'all') AS gender,
       coalesce(age_band, 'all') AS age_band, count(DISTINCT n) AS purchases, count(DISTINCT user_id) AS buyers
FROM fits GROUP BY CUBE (month, category, gender, age_band) HAVING count(*) > 0
"""
