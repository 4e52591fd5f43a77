"""Profile table health: code counts, repeated and conflicting profiles, shoppers without one.

Per-shopper checks group twice, first by (user, age_range, gender) and then
by user, instead of collecting each shopper's rows; nulls compare equal in
both groupings, and neither step holds a whole group in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes


def profile_code_counts(info: DataFrame) -> DataFrame:
    """attribute, code, profile_rows, users for every age and gender value, null included.

    One scan: each profile row is unpivoted into an age row and a gender row.
    """
    long = info.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.lit("age_range").alias("attribute"), F.col("age_range").alias("code")),
                F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("code")),
            )
        ).alias("kv"),
    ).select("user_id", "kv.attribute", "kv.code")
    per_user = long.groupBy("attribute", "code", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("attribute", "code").agg(
        F.sum("n").cast("long").alias("profile_rows"),
        F.count("user_id").alias("users"),
    )


def _per_user(info: DataFrame) -> DataFrame:
    """user_id, profile_rows, distinct_profiles and row counts of unknown codes."""
    combos = info.groupBy("user_id", "age_range", "gender").agg(F.count(F.lit(1)).alias("rows"))
    age = F.col("age_range")
    gender = F.col("gender")
    return combos.groupBy("user_id").agg(
        F.sum("rows").cast("long").alias("profile_rows"),
        F.count(F.lit(1)).alias("distinct_profiles"),
        F.sum(F.when(age.isNull() | ~age.between(1, 8), F.col("rows")).otherwise(0))
        .cast("long")
        .alias("unknown_age_rows"),
        F.sum(F.when(age.isNotNull() & ~age.between(0, 8), F.col("rows")).otherwise(0))
        .cast("long")
        .alias("invalid_age_rows"),
        F.sum(F.when(~F.coalesce(codes.is_known_gender(gender), F.lit(False)), F.col("rows")).otherwise(0))
        .cast("long")
        .alias("unknown_gender_rows"),
    )


def profile_conflicts(info: DataFrame) -> DataFrame:
    """user_id, profile_rows, distinct_profiles, conflicting for shoppers with two or more rows."""
    return (
        _per_user(info)
        .where(F.col("profile_rows") >= 2)
        .select(
            "user_id",
            "profile_rows",
            "distinct_profiles",
            (F.col("distinct_profiles") > 1).alias("conflicting"),
        )
    )


def profile_completeness(info: DataFrame) -> DataFrame:
    """One row summarising completeness and consistency of the profile table."""
    return _per_user(info).agg(
        F.coalesce(F.sum("profile_rows"), F.lit(0)).cast("long").alias("profile_rows"),
        F.count("user_id").alias("users"),
        F.coalesce(F.sum("unknown_age_rows"), F.lit(0)).cast("long").alias("unknown_age_rows"),
        F.coalesce(F.sum("invalid_age_rows"), F.lit(0)).cast("long").alias("invalid_age_rows"),
        F.coalesce(F.sum("unknown_gender_rows"), F.lit(0)).cast("long").alias("unknown_gender_rows"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("profile_rows") >= 2)).alias("repeated_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("distinct_profiles") >= 2)).alias("conflicting_users"),
    )


def users_without_profile(log: DataFrame, info: DataFrame) -> DataFrame:
    """user_id, actions, purchases of shoppers in the log with no profile row.

    The log is summed per shopper first, so the anti join sees one row per
    shopper rather than every action.
    """
    activity = (
        log.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("action_type") == codes.PURCHASE).alias("purchases"),
        )
    )
    return activity.join(info.select("user_id"), "user_id", "left_anti")


PROFILE_CODE_COUNTS_SQL = """
SELECT 'age_range' AS attribute, age_range AS code, CAST(count(*) AS BIGINT) AS profile_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_info GROUP BY age_range
UNION ALL
SELECT 'gender', gender, CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT)
FROM user_info GROUP BY gender
"""

PROFILE_CONFLICTS_SQL = """
SELECT user_id, CAST(sum(n) AS BIGINT) AS profile_rows, CAST(count(*) AS BIGINT) AS distinct_profiles,
       count(*) > 1 AS conflicting
FROM (SELECT user_id, age_range, gender, count(*) AS n FROM user_info GROUP BY ALL) c
GROUP BY user_id
HAVING sum(n) >= 2
"""

PROFILE_COMPLETENESS_SQL = """
WITH per_user AS (
  SELECT user_id, sum(n) AS rows, count(*) AS combos
  FROM (SELECT user_id, age_range, gender, count(*) AS n FROM user_info GROUP BY ALL) c
  GROUP BY user_id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM user_info) AS profile_rows,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM user_info) AS users,
       (SELECT CAST(count(*) AS BIGINT) FROM user_info
         WHERE age_range IS NULL OR age_range NOT BETWEEN 1 AND 8) AS unknown_age_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM user_info
         WHERE age_range IS NOT NULL AND age_range NOT BETWEEN 0 AND 8) AS invalid_age_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM user_info
         WHERE gender IS NULL OR gender NOT IN (0, 1)) AS unknown_gender_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM per_user WHERE user_id IS NOT NULL AND rows >= 2) AS repeated_users,
       (SELECT CAST(count(*) AS BIGINT) FROM per_user WHERE user_id IS NOT NULL AND combos >= 2) AS conflicting_users
"""

USERS_WITHOUT_PROFILE_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases
FROM user_log
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)
GROUP BY user_id
"""
