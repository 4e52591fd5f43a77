"""Who buys: buyer lists and the gender and age split of buyers, overall and per seller.

A buyer is a distinct shopper with at least one purchase. Shares count
distinct (shopper, attribute) pairs from the profiles of buyers, so a
shopper with two conflicting profile rows counts under both values and an
exact repeat counts once. The total is the number of such pairs with a
known value; proportions are rounded half up to four decimals.

Scale notes: buyers are deduplicated before they meet the profiles (the
purchase rows collapse to one row per shopper in a partial aggregate), and
the per-seller shares join (seller, buyer) rows to (buyer, attribute) rows
on the shopper key, so a hot seller's buyers spread over all join tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..operators import aggregates, joins


def buyer_attribute_pairs(log: DataFrame, info: DataFrame, attr: str) -> DataFrame:
    """Distinct (user_id, attr) of buyers whose ``attr`` is known."""
    known = codes.is_known_gender(attr) if attr == "gender" else codes.is_known_age(attr)
    return joins.buyer_profiles(log, info.where(known), [attr])


def _shares(pairs: DataFrame, group: str) -> DataFrame:
    counts = pairs.groupBy(group).agg(F.count(F.lit(1)).alias("buyers"))
    return aggregates.share_of_total(counts, "buyers").select(group, "buyers", "proportion")


def buyer_gender_share(log: DataFrame, info: DataFrame) -> DataFrame:
    """gender, buyers, proportion over buyers of known gender (0 female, 1 male)."""
    return _shares(buyer_attribute_pairs(log, info, "gender"), "gender")


def buyer_age_code_share(log: DataFrame, info: DataFrame) -> DataFrame:
    """age_range, buyers, proportion for each of the age codes 1 to 8 (7 and 8 apart)."""
    return _shares(buyer_attribute_pairs(log, info, "age_range"), "age_range")


def buyer_age_band_share(log: DataFrame, info: DataFrame) -> DataFrame:
    """age_band, buyers, proportion over seven bands; codes 7 and 8 merge into '>=50'.

    Proportions are taken after merging, so the merged band is rounded once.
    """
    pairs = buyer_attribute_pairs(log, info, "age_range").withColumn("age_band", codes.age_band())
    return _shares(pairs, "age_band")


def seller_buyers(log: DataFrame) -> DataFrame:
    """Distinct (seller_id, user_id) with a purchase at that seller."""
    return (
        log.where(
            (F.col("action_type") == codes.PURCHASE)
            & F.col("seller_id").isNotNull()
            & F.col("user_id").isNotNull()
        )
        .select("seller_id", "user_id")
        .distinct()
    )


def _seller_shares(log: DataFrame, info: DataFrame, attr: str, group: str) -> DataFrame:
    known = codes.is_known_gender(attr) if attr == "gender" else codes.is_known_age(attr)
    profile_pairs = info.where(known & F.col("user_id").isNotNull()).select("user_id", attr).distinct()
    pairs = seller_buyers(log).join(profile_pairs, "user_id", "inner")
    if group == "age_band":
        pairs = pairs.withColumn("age_band", codes.age_band())
    counts = pairs.groupBy("seller_id", group).agg(F.count(F.lit(1)).alias("buyers"))
    return aggregates.share_of_total(counts, "buyers", within=["seller_id"]).select(
        "seller_id", group, "buyers", "proportion"
    )


def seller_buyer_gender_share(log: DataFrame, info: DataFrame) -> DataFrame:
    """seller_id, gender, buyers, proportion of each seller's buyers of known gender."""
    return _seller_shares(log, info, "gender", "gender")


def seller_buyer_age_band_share(log: DataFrame, info: DataFrame) -> DataFrame:
    """seller_id, age_band, buyers, proportion of each seller's buyers of known age."""
    return _seller_shares(log, info, "age_range", "age_band")


def buyer_code_shares(log: DataFrame, info: DataFrame) -> DataFrame:
    """attribute, code, buyers, proportion: the gender split and the age-code split in one table."""
    splits = {"gender": buyer_gender_share(log, info), "age_range": buyer_age_code_share(log, info)}
    gender, age = (split.select(F.lit(name).alias("attribute"), F.col(name).alias("code"), "buyers", "proportion") for name, split in splits.items())
    return gender.unionByName(age)


def seller_repeat_buyer_profile(train: DataFrame, info: DataFrame) -> DataFrame:
    """merchant_id, attribute, value, repeat_buyers, one_time_buyers, repeat_share, one_time_share.

    Sets the gender and age bands of a merchant's labelled repeat buyers against
    those of its one-time buyers. Shoppers are distinct per merchant and label, and
    their known codes distinct per shopper, before the two are joined by shopper.
    """
    buyers = train.where(F.col("label").isin(0, 1)).select("merchant_id", "user_id", "label").distinct()
    gender = info.where(codes.is_known_gender()).select("user_id", F.lit("gender").alias("attribute"), "gender", codes.gender_label().alias("value"))
    age = info.where(codes.is_known_age()).select("user_id", F.lit("age_band"), "age_range", codes.age_band())
    known = gender.union(age).distinct().drop("gender")
    groups = {"repeat": 1, "one_time": 0}
    counts = buyers.join(known, "user_id").groupBy("merchant_id", "attribute", "value").agg(
        *(F.count_if(F.col("label") == label).alias(f"{name}_buyers") for name, label in groups.items())
    )
    within = Window.partitionBy("merchant_id", "attribute")  # at most seven rows
    sums = counts.withColumns({f"{name}_sum": F.sum(f"{name}_buyers").over(within) for name in groups})
    shares = [codes.round_half_up(f"{name}_buyers", f"{name}_sum").alias(f"{name}_share") for name in groups]
    return sums.select("merchant_id", "attribute", "value", "repeat_buyers", "one_time_buyers", *shares)


def buyer_profiles(log: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct (user_id, age_range, gender) profile rows of buyers; nulls compare equal."""
    return joins.buyer_profiles(log, info, ["age_range", "gender"])


def distinct_buyers(log: DataFrame) -> DataFrame:
    """user_id, purchases for every shopper with a purchase."""
    return (
        log.where((F.col("action_type") == codes.PURCHASE) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def buyer_shares_sql(spark: SparkSession, log: DataFrame, info: DataFrame, sql: str) -> DataFrame:
    """Run one of the share queries below as Spark SQL over views named user_log and user_info."""
    from ..sources.sql import sql_over_views

    return sql_over_views(spark, sql, user_log=log, user_info=info)


# Share queries in SQL that runs unchanged in Spark SQL and DuckDB. Rounding is
# half up on the exact ratio: floor((20000 * n + d) / (2 * d)) / 10000.

BUYER_GENDER_SHARE_SQL = """
WITH buyers AS (SELECT DISTINCT user_id FROM user_log WHERE action_type = 2 AND user_id IS NOT NULL),
pairs AS (SELECT DISTINCT i.user_id, i.gender
          FROM user_info i JOIN buyers b ON i.user_id = b.user_id
          WHERE i.gender IN (0, 1)),
counts AS (SELECT gender, count(*) AS buyers FROM pairs GROUP BY gender),
totals AS (SELECT gender, buyers, sum(buyers) OVER () AS total FROM counts)
SELECT gender, CAST(buyers AS BIGINT) AS buyers,
       CAST(floor((20000 * buyers + total) / (2 * total)) AS DOUBLE) / 10000 AS proportion
FROM totals
"""

BUYER_AGE_CODE_SHARE_SQL = """
WITH buyers AS (SELECT DISTINCT user_id FROM user_log WHERE action_type = 2 AND user_id IS NOT NULL),
pairs AS (SELECT DISTINCT i.user_id, i.age_range
          FROM user_info i JOIN buyers b ON i.user_id = b.user_id
          WHERE i.age_range BETWEEN 1 AND 8),
counts AS (SELECT age_range, count(*) AS buyers FROM pairs GROUP BY age_range),
totals AS (SELECT age_range, buyers, sum(buyers) OVER () AS total FROM counts)
SELECT age_range, CAST(buyers AS BIGINT) AS buyers,
       CAST(floor((20000 * buyers + total) / (2 * total)) AS DOUBLE) / 10000 AS proportion
FROM totals
"""

# Age band labels per code, as text: 1 '<18', 2 '[18,24]', 3 '[25,29]', 4 '[30,34]',
# 5 '[35,39]', 6 '[40,49]', 7 and 8 '>=50'.
BUYER_AGE_BAND_SHARE_SQL = """
WITH buyers AS (SELECT DISTINCT user_id FROM user_log WHERE action_type = 2 AND user_id IS NOT NULL),
pairs AS (SELECT DISTINCT i.user_id, i.age_range
          FROM user_info i JOIN buyers b ON i.user_id = b.user_id
          WHERE i.age_range BETWEEN 1 AND 8),
banded AS (SELECT CASE age_range WHEN 1 THEN '<18' WHEN 2 THEN '[18,24]' WHEN 3 THEN '[25,29]'
                  WHEN 4 THEN '[30,34]' WHEN 5 THEN '[35,39]' WHEN 6 THEN '[40,49]'
                  ELSE '>=50' END AS age_band FROM pairs),
counts AS (SELECT age_band, count(*) AS buyers FROM banded GROUP BY age_band),
totals AS (SELECT age_band, buyers, sum(buyers) OVER () AS total FROM counts)
SELECT age_band, CAST(buyers AS BIGINT) AS buyers,
       CAST(floor((20000 * buyers + total) / (2 * total)) AS DOUBLE) / 10000 AS proportion
FROM totals
"""

SELLER_BUYER_GENDER_SHARE_SQL = """
WITH sb AS (SELECT DISTINCT seller_id, user_id FROM user_log
            WHERE action_type = 2 AND seller_id IS NOT NULL AND user_id IS NOT NULL),
pp AS (SELECT DISTINCT user_id, gender FROM user_info WHERE gender IN (0, 1)),
counts AS (SELECT sb.seller_id, pp.gender, count(*) AS buyers
           FROM sb JOIN pp ON sb.user_id = pp.user_id GROUP BY sb.seller_id, pp.gender),
totals AS (SELECT seller_id, gender, buyers, sum(buyers) OVER (PARTITION BY seller_id) AS total FROM counts)
SELECT seller_id, gender, CAST(buyers AS BIGINT) AS buyers,
       CAST(floor((20000 * buyers + total) / (2 * total)) AS DOUBLE) / 10000 AS proportion
FROM totals
"""

SELLER_BUYER_AGE_BAND_SHARE_SQL = """
WITH sb AS (SELECT DISTINCT seller_id, user_id FROM user_log
            WHERE action_type = 2 AND seller_id IS NOT NULL AND user_id IS NOT NULL),
pp AS (SELECT DISTINCT user_id, age_range FROM user_info WHERE age_range BETWEEN 1 AND 8),
banded AS (SELECT sb.seller_id,
                  CASE pp.age_range WHEN 1 THEN '<18' WHEN 2 THEN '[18,24]' WHEN 3 THEN '[25,29]'
                  WHEN 4 THEN '[30,34]' WHEN 5 THEN '[35,39]' WHEN 6 THEN '[40,49]'
                  ELSE '>=50' END AS age_band
           FROM sb JOIN pp ON sb.user_id = pp.user_id),
counts AS (SELECT seller_id, age_band, count(*) AS buyers FROM banded GROUP BY seller_id, age_band),
totals AS (SELECT seller_id, age_band, buyers, sum(buyers) OVER (PARTITION BY seller_id) AS total FROM counts)
SELECT seller_id, age_band, CAST(buyers AS BIGINT) AS buyers,
       CAST(floor((20000 * buyers + total) / (2 * total)) AS DOUBLE) / 10000 AS proportion
FROM totals
"""

BUYER_PROFILES_SQL = """
SELECT DISTINCT i.user_id, i.age_range, i.gender
FROM user_info i
WHERE i.user_id IN (SELECT user_id FROM user_log WHERE action_type = 2)
"""

DISTINCT_BUYERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS purchases
FROM user_log WHERE action_type = 2 AND user_id IS NOT NULL
GROUP BY user_id
"""

SELLER_REPEAT_BUYER_PROFILE_SQL = """
WITH buyers AS (SELECT DISTINCT merchant_id, user_id, label FROM train_pairs WHERE label IN (0, 1)),
known AS (SELECT DISTINCT user_id, 'gender' AS attribute, gender AS code, CASE gender WHEN 0 THEN 'female' ELSE 'male' END AS value
          FROM user_info WHERE gender IN (0, 1)
          UNION ALL
          SELECT DISTINCT user_id, 'age_band', age_range,
                 CASE age_range WHEN 1 THEN '<18' WHEN 2 THEN '[18,24]' WHEN 3 THEN '[25,29]' WHEN 4 THEN '[30,34]'
                                WHEN 5 THEN '[35,39]' WHEN 6 THEN '[40,49]' ELSE '>=50' END
          FROM user_info WHERE age_range BETWEEN 1 AND 8),
counts AS (SELECT merchant_id, attribute, value, count(*) FILTER (WHERE label = 1) AS repeat_buyers,
                  count(*) FILTER (WHERE label = 0) AS one_time_buyers
           FROM buyers JOIN known USING (user_id) GROUP BY ALL),
totals AS (SELECT *, sum(repeat_buyers) OVER w AS r, sum(one_time_buyers) OVER w AS o
           FROM counts WINDOW w AS (PARTITION BY merchant_id, attribute))
SELECT merchant_id, attribute, value, repeat_buyers, one_time_buyers,
       CASE WHEN r > 0 THEN CAST(floor((20000 * repeat_buyers + r) / (2 * r)) AS DOUBLE) / 10000 END AS repeat_share,
       CASE WHEN o > 0 THEN CAST(floor((20000 * one_time_buyers + o) / (2 * o)) AS DOUBLE) / 10000 END AS one_time_share
FROM totals
"""
