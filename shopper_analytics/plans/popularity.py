"""Popularity counts and rankings of items, sellers, categories and brands.

Popularity is the number of engagement rows (carts, purchases, favourites and
any other non-click code); repeated rows each count. Rankings order by
popularity descending, then key ascending, and number the first k from 1.

Scale notes: every count is a partial plus final hash aggregate, so a hot
item or seller is pre-summed inside each map task. Rankings restricted to
shoppers of a profile group first collapse the log to (user, seller) counts
and the profiles to (user, group) multiplicities, and only then join: a hot
shopper sends one row per seller instead of one row per action through the
join, and the join never multiplies raw log rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..operators import aggregates, ranking


def item_popularity(log: DataFrame) -> DataFrame:
    """item_id, popularity for every item with at least one engagement."""
    return aggregates.popularity(log, "item_id")


def item_popularity_with_zeros(log: DataFrame) -> DataFrame:
    """item_id, popularity for every item in the log; click-only items get 0."""
    return aggregates.popularity_with_zeros(log, "item_id")


def seller_popularity(log: DataFrame) -> DataFrame:
    """Per seller: engagements, and engagements counting null actions too.

    Sellers appear when they have any non-click row, null actions included.
    """
    return (
        log.where(codes.is_engagement_or_unknown() & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_if(codes.is_engagement()).alias("popularity"),
            F.count(F.lit(1)).alias("popularity_with_unknown"),
        )
    )


def top_keys(
    log: DataFrame,
    key: str,
    k: int = 100,
    count_unknown: bool = False,
    keep_zero: bool = False,
) -> DataFrame:
    """rank, key, popularity of the k most engaged values of ``key``."""
    if keep_zero:
        counts = aggregates.popularity_with_zeros(log, key, count_unknown)
    else:
        counts = aggregates.popularity(log, key, count_unknown)
    return ranking.rank_top_k(counts, key, "popularity", k)


def top_items(log: DataFrame, k: int = 100, count_unknown: bool = False, keep_zero: bool = False) -> DataFrame:
    """rank, item_id, popularity of the k most engaged items.

    ``count_unknown`` also counts rows with a null action; ``keep_zero`` lets
    click-only items fill the ranking with popularity 0 when fewer than k
    items have an engagement.
    """
    return top_keys(log, "item_id", k, count_unknown, keep_zero)


def top_sellers(log: DataFrame, k: int = 100) -> DataFrame:
    """rank, seller_id, popularity over all shoppers, with or without a profile."""
    return top_keys(log, "seller_id", k)


def top_categories(log: DataFrame, k: int = 100) -> DataFrame:
    return top_keys(log, "cat_id", k)


def top_brands(log: DataFrame, k: int = 100) -> DataFrame:
    """Rows with a null brand_id are left out."""
    return top_keys(log, "brand_id", k)


def _user_seller_engagements(log: DataFrame, count_unknown: bool, keep_zero: bool = False) -> DataFrame:
    """(user_id, seller_id, n): the log collapsed to engagement counts per shopper and seller."""
    cond = codes.is_engagement_or_unknown() if count_unknown else codes.is_engagement()
    base = log.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
    if keep_zero:
        return base.groupBy("user_id", "seller_id").agg(F.count_if(cond).alias("n"))
    return base.where(cond).groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))


def _profile_multiplicity(profiles: DataFrame, group_col: str | None = None) -> DataFrame:
    """(user_id[, group], copies): how many profile rows each shopper has in each group."""
    cols = ["user_id"] + ([group_col] if group_col else [])
    return profiles.where(F.col("user_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def seller_popularity_among(
    log: DataFrame,
    profiles: DataFrame,
    group_col: str | None = None,
    count_unknown: bool = True,
    keep_zero: bool = False,
) -> DataFrame:
    """Engagements per seller (and profile group), each action counted once per matching profile row.

    Equals joining every log row to every profile row of its shopper and
    counting, without materialising that join.
    """
    per_user = _user_seller_engagements(log, count_unknown, keep_zero)
    copies = _profile_multiplicity(profiles, group_col)
    keys = ([group_col] if group_col else []) + ["seller_id"]
    return (
        per_user.join(copies, "user_id", "inner")
        .groupBy(*keys)
        .agg(F.sum(F.col("n") * F.col("copies")).cast("long").alias("popularity"))
    )


def top_sellers_young(
    log: DataFrame,
    info: DataFrame,
    ages: Iterable[int] = codes.YOUNG_AGE_CODES,
    k: int = 100,
    count_unknown: bool = True,
    keep_zero: bool = False,
) -> DataFrame:
    """rank, seller_id, popularity among shoppers whose profile age code is in ``ages``.

    Each action counts once per young profile row of its shopper (repeated
    profile rows count again). By default null actions count as engagements.
    """
    young = info.where(F.col("age_range").isin(*list(ages)))
    counts = seller_popularity_among(log, young, None, count_unknown, keep_zero)
    return ranking.rank_top_k(counts, "seller_id", "popularity", k)


def top_items_per_seller(log: DataFrame, k: int = 10) -> DataFrame:
    """seller_id, rank, item_id, popularity: each seller's k most engaged items."""
    counts = (
        log.where(codes.is_engagement() & F.col("seller_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("seller_id", "item_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )
    return ranking.top_k_per_group(counts, "seller_id", "item_id", "popularity", k)


def top_items_per_category(log: DataFrame, k: int = 10) -> DataFrame:
    """cat_id, rank, item_id, popularity: each category's k most engaged items."""
    counts = (
        log.where(codes.is_engagement() & F.col("cat_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("cat_id", "item_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )
    return ranking.top_k_per_group(counts, "cat_id", "item_id", "popularity", k)


def top_sellers_per_age_band(log: DataFrame, info: DataFrame, k: int = 10) -> DataFrame:
    """age_band, rank, seller_id, popularity: the k top sellers among shoppers of each band.

    Null actions count as engagements, as in the young-shopper ranking.
    """
    banded = info.where(codes.is_known_age()).withColumn("age_band", codes.age_band())
    counts = seller_popularity_among(log, banded, "age_band", count_unknown=True)
    return ranking.top_k_per_group(counts, "age_band", "seller_id", "popularity", k)


def top_sellers_per_gender(log: DataFrame, info: DataFrame, k: int = 10) -> DataFrame:
    """gender, rank, seller_id, popularity: the k top sellers among female and male shoppers."""
    known = info.where(codes.is_known_gender())
    counts = seller_popularity_among(log, known, "gender", count_unknown=True)
    return ranking.top_k_per_group(counts, "gender", "seller_id", "popularity", k)


# Reference SQL (DuckDB dialect) over tables registered under their own names.

ITEM_POPULARITY_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS popularity
FROM user_log
WHERE action_type IS NOT NULL AND action_type <> 0 AND item_id IS NOT NULL
GROUP BY item_id
"""

ITEM_POPULARITY_WITH_ZEROS_SQL = """
SELECT item_id,
       CAST(count(*) FILTER (WHERE action_type IS NOT NULL AND action_type <> 0) AS BIGINT) AS popularity
FROM user_log
WHERE item_id IS NOT NULL
GROUP BY item_id
"""

SELLER_POPULARITY_SQL = """
SELECT seller_id,
       CAST(count(*) FILTER (WHERE action_type IS NOT NULL) AS BIGINT) AS popularity,
       CAST(count(*) AS BIGINT) AS popularity_with_unknown
FROM user_log
WHERE (action_type IS NULL OR action_type <> 0) AND seller_id IS NOT NULL
GROUP BY seller_id
"""


def _top_sql(key: str, k: int = 100) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, {key}) AS BIGINT) AS rank, {key}, popularity
FROM (SELECT {key}, CAST(count(*) AS BIGINT) AS popularity
      FROM user_log
      WHERE action_type IS NOT NULL AND action_type <> 0 AND {key} IS NOT NULL
      GROUP BY {key}) AS counts
ORDER BY popularity DESC, {key}
LIMIT {k}
"""


TOP_ITEMS_SQL = _top_sql("item_id")
TOP_SELLERS_SQL = _top_sql("seller_id")
TOP_CATEGORIES_SQL = _top_sql("cat_id")
TOP_BRANDS_SQL = _top_sql("brand_id")

TOP_SELLERS_YOUNG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, seller_id) AS BIGINT) AS rank, seller_id, popularity
FROM (SELECT l.seller_id, CAST(count(*) AS BIGINT) AS popularity
      FROM user_log l JOIN user_info i ON l.user_id = i.user_id
      WHERE i.age_range IN (1, 2, 3) AND (l.action_type IS NULL OR l.action_type <> 0)
        AND l.seller_id IS NOT NULL
      GROUP BY l.seller_id) AS counts
ORDER BY popularity DESC, seller_id
LIMIT 100
"""

TOP_ITEMS_PER_SELLER_SQL = """
SELECT seller_id, rank, item_id, popularity FROM (
  SELECT seller_id, item_id, popularity,
         CAST(row_number() OVER (PARTITION BY seller_id ORDER BY popularity DESC, item_id) AS BIGINT) AS rank
  FROM (SELECT seller_id, item_id, CAST(count(*) AS BIGINT) AS popularity
        FROM user_log
        WHERE action_type IS NOT NULL AND action_type <> 0
          AND seller_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY seller_id, item_id) AS counts) AS ranked
WHERE rank <= 10
"""

TOP_ITEMS_PER_CATEGORY_SQL = """
SELECT cat_id, rank, item_id, popularity FROM (
  SELECT cat_id, item_id, popularity,
         CAST(row_number() OVER (PARTITION BY cat_id ORDER BY popularity DESC, item_id) AS BIGINT) AS rank
  FROM (SELECT cat_id, item_id, CAST(count(*) AS BIGINT) AS popularity
        FROM user_log
        WHERE action_type IS NOT NULL AND action_type <> 0
          AND cat_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY cat_id, item_id) AS counts) AS ranked
WHERE rank <= 10
"""

# Age band labels per code, as text: 1 '<18', 2 '[18,24]', 3 '[25,29]', 4 '[30,34]',
# 5 '[35,39]', 6 '[40,49]', 7 and 8 '>=50'.
AGE_BAND_CASE_SQL = """CASE age_range WHEN 1 THEN '<18' WHEN 2 THEN '[18,24]' WHEN 3 THEN '[25,29]'
  WHEN 4 THEN '[30,34]' WHEN 5 THEN '[35,39]' WHEN 6 THEN '[40,49]'
  WHEN 7 THEN '>=50' WHEN 8 THEN '>=50' END"""

TOP_SELLERS_PER_AGE_BAND_SQL = f"""
SELECT age_band, rank, seller_id, popularity FROM (
  SELECT age_band, seller_id, popularity,
         CAST(row_number() OVER (PARTITION BY age_band ORDER BY popularity DESC, seller_id) AS BIGINT) AS rank
  FROM (SELECT p.age_band, l.seller_id, CAST(count(*) AS BIGINT) AS popularity
        FROM user_log l
        JOIN (SELECT user_id, {AGE_BAND_CASE_SQL} AS age_band FROM user_info
              WHERE age_range BETWEEN 1 AND 8) p ON l.user_id = p.user_id
        WHERE (l.action_type IS NULL OR l.action_type <> 0) AND l.seller_id IS NOT NULL
        GROUP BY p.age_band, l.seller_id) AS counts) AS ranked
WHERE rank <= 10
"""

TOP_SELLERS_PER_GENDER_SQL = """
SELECT gender, rank, seller_id, popularity FROM (
  SELECT gender, seller_id, popularity,
         CAST(row_number() OVER (PARTITION BY gender ORDER BY popularity DESC, seller_id) AS BIGINT) AS rank
  FROM (SELECT i.gender, l.seller_id, CAST(count(*) AS BIGINT) AS popularity
        FROM user_log l JOIN user_info i ON l.user_id = i.user_id
        WHERE i.gender IN (0, 1) AND (l.action_type IS NULL OR l.action_type <> 0)
          AND l.seller_id IS NOT NULL
        GROUP BY i.gender, l.seller_id) AS counts) AS ranked
WHERE rank <= 10
"""
