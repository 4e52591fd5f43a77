"""Activity profiles of the log: per action code, per day, per shopper, seller, item and pair.

Days are the ``time_stamp`` text trimmed of spaces when it is four digits
MMDD naming a calendar day; anything else has no day. All jobs are single
grouped aggregates over one log scan. Distinct counts run in Spark's
two-level form (first by group and value, then by group), so a hot seller or
shopper is spread over many tasks before its values are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..operators.dealing import deal


def action_type_counts(log: DataFrame) -> DataFrame:
    """action_type, actions, users, share for every action code present, null included.

    Rows are first counted per (code, shopper), then per code, which gives
    the distinct shoppers without expanding the rows. The share is over all
    log rows; its window spans the handful of codes.
    """
    per_user = log.groupBy("action_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("action_type").agg(
        F.sum("n").cast("long").alias("actions"),
        F.count("user_id").alias("users"),
    )
    total = F.sum("actions").over(Window.partitionBy())
    return counts.withColumn("share", F.col("actions") / total)


def daily_action_counts(log: DataFrame) -> DataFrame:
    """day, action_type, actions; unreadable days form one null-day group."""
    return (
        log.withColumn("day", codes.day_of())
        .groupBy("day", "action_type")
        .agg(F.count(F.lit(1)).alias("actions"))
    )


def daily_seller_engagements(log: DataFrame) -> DataFrame:
    """day, seller_id, engagements, purchases for rows with a readable day."""
    return (
        log.where(codes.is_engagement() & F.col("seller_id").isNotNull())
        .withColumn("day", codes.day_of())
        .where(F.col("day").isNotNull())
        .groupBy("day", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.count_if(F.col("action_type") == codes.PURCHASE).alias("purchases"),
        )
    )


FESTIVAL_DAY = "1111"


def festival_share_by_seller(log: DataFrame, festival_day: str = FESTIVAL_DAY) -> DataFrame:
    """Per seller: engagements and purchases on the festival day against the whole season.

    Over engagement rows with a readable day: engagements,
    festival_engagements, festival_share, purchases, festival_purchases and
    festival_purchase_share (null without purchases).
    """
    day = F.col("day")
    purchase = F.col("action_type") == codes.PURCHASE
    counts = (
        log.where(codes.is_engagement() & F.col("seller_id").isNotNull())
        .withColumn("day", codes.day_of())
        .where(day.isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.count_if(day == festival_day).alias("festival_engagements"),
            F.count_if(purchase).alias("purchases"),
            F.count_if(purchase & (day == festival_day)).alias("festival_purchases"),
        )
    )
    return counts.select(
        "seller_id",
        "engagements",
        "festival_engagements",
        (F.col("festival_engagements") / F.col("engagements")).alias("festival_share"),
        "purchases",
        "festival_purchases",
        F.when(F.col("purchases") > 0, F.col("festival_purchases") / F.col("purchases")).alias(
            "festival_purchase_share"
        ),
    )


def _day_number() -> Column:
    """The day as the number MMDD: groupings keep a number's minimum in place, but sort all rows for a text's."""
    return codes.day_of().cast("int")


def _day_text(number: str) -> Column:
    return F.lpad(F.col(number).cast("string"), 4, "0").alias(number)


def _distinct_per_user(rows: DataFrame, col: str, name: str) -> DataFrame:
    """user_id and the number of distinct non-null values of ``col``, by two plain groupings."""
    return (
        deal(rows.where(F.col(col).isNotNull()).select("user_id", col), "user_id", col)
        .groupBy("user_id", col)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def user_activity_summary(log: DataFrame) -> DataFrame:
    """Per shopper: actions by type, distinct items, sellers and days, first and last day.

    Counts by type are first summed per (shopper, day), which also yields the
    distinct days as the non-null day rows of the second grouping; items and
    sellers are each their own two-level grouping. Rows are dealt to the tasks
    by both keys first, as most shoppers meet an item, seller or day only a few
    times. All three results are hash partitioned on user_id, so the joins that
    put them side by side add no shuffle.
    """
    a = F.col("action_type")
    rows = log.where(F.col("user_id").isNotNull())
    per_day = (
        deal(rows.select("user_id", _day_number().alias("day"), "action_type"), "user_id", "day")
        .groupBy("user_id", "day")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_if(a == codes.CLICK).alias("clicks"),
            F.count_if(a == codes.CART).alias("carts"),
            F.count_if(a == codes.PURCHASE).alias("purchases"),
            F.count_if(a == codes.FAVOURITE).alias("favourites"),
            F.count_if(a.isNull() | ~a.isin(*codes.ACTION_CODES)).alias("other_actions"),
        )
    )
    sums = ["actions", "clicks", "carts", "purchases", "favourites", "other_actions"]
    counts = per_day.groupBy("user_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in sums],
        F.count("day").alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    joined = counts.join(_distinct_per_user(rows, "item_id", "items"), "user_id", "left").join(
        _distinct_per_user(rows, "seller_id", "sellers"), "user_id", "left"
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "user_id",
        *sums,
        F.coalesce("items", zero).alias("items"),
        F.coalesce("sellers", zero).alias("sellers"),
        "active_days",
        _day_text("first_day"),
        _day_text("last_day"),
    )


def seller_conversion(log: DataFrame) -> DataFrame:
    """seller_id, visitors, buyers, conversion = buyers / visitors (distinct shoppers).

    One (seller, shopper) row with a bought flag, then one row per seller:
    two plain groupings instead of two distinct counts.
    """
    per_visitor = (
        log.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "user_id")
        .agg(F.max((F.col("action_type") == codes.PURCHASE).cast("int")).alias("bought"))
    )
    return (
        per_visitor.groupBy("seller_id")
        .agg(
            F.count("user_id").alias("visitors"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("bought") == 1)).alias("buyers"),
        )
        .withColumn("conversion", F.try_divide(F.col("buyers"), F.col("visitors")).cast("double"))
    )


def item_conversion(log: DataFrame) -> DataFrame:
    """item_id, clicks, purchases, purchases_per_click (null without clicks)."""
    a = F.col("action_type")
    return (
        log.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count_if(a == codes.CLICK).alias("clicks"),
            F.count_if(a == codes.PURCHASE).alias("purchases"),
        )
        .withColumn(
            "purchases_per_click",
            F.when(F.col("clicks") > 0, F.col("purchases") / F.col("clicks")).cast("double"),
        )
    )


def pair_activity_span(log: DataFrame) -> DataFrame:
    """Per (user_id, merchant_id): first_day, last_day, active_days and actions with a day.

    Counted per (shopper, merchant, day) first, so the distinct days are the
    rows of the second grouping. Both groupings run where the pair's rows were
    dealt to, with one shuffle.
    """
    days = log.select("user_id", F.col("seller_id").alias("merchant_id"), _day_number().alias("day")).where(F.col("day").isNotNull())
    per_day = deal(days, "user_id", "merchant_id").groupBy("user_id", "merchant_id", "day").agg(F.count(F.lit(1)).alias("n"))
    spans = per_day.groupBy("user_id", "merchant_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("long").alias("actions"),
    )
    return spans.select("user_id", "merchant_id", _day_text("first_day"), _day_text("last_day"), "active_days", "actions")


# A calendar day MMDD after trimming spaces (February up to 29), else null; shared by the SQL below.
DAY_SQL = """(CASE WHEN regexp_full_match(trim(time_stamp, ' '), '[0-9]{4}')
       AND TRY_CAST(substr(trim(time_stamp, ' '), 1, 2) AS INT) BETWEEN 1 AND 12
       AND TRY_CAST(substr(trim(time_stamp, ' '), 3, 2) AS INT) BETWEEN 1 AND
           [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][TRY_CAST(substr(trim(time_stamp, ' '), 1, 2) AS INT)]
  THEN trim(time_stamp, ' ') END)"""

ACTION_TYPE_COUNTS_SQL = """
SELECT action_type, CAST(count(*) AS BIGINT) AS actions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM user_log GROUP BY action_type
"""

DAILY_ACTION_COUNTS_SQL = f"""
SELECT {DAY_SQL} AS day, action_type, CAST(count(*) AS BIGINT) AS actions
FROM user_log GROUP BY 1, 2
"""

DAILY_SELLER_ENGAGEMENTS_SQL = f"""
SELECT day, seller_id, CAST(count(*) AS BIGINT) AS engagements,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases
FROM (SELECT {DAY_SQL} AS day, seller_id, action_type FROM user_log
      WHERE action_type IS NOT NULL AND action_type <> 0 AND seller_id IS NOT NULL) d
WHERE day IS NOT NULL
GROUP BY day, seller_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourites,
       CAST(count(*) FILTER (WHERE action_type IS NULL OR action_type NOT IN (0, 1, 2, 3)) AS BIGINT)
         AS other_actions,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers,
       CAST(count(DISTINCT day) AS BIGINT) AS active_days,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, {DAY_SQL} AS day FROM user_log WHERE user_id IS NOT NULL) d
GROUP BY user_id
"""

SELLER_CONVERSION_SQL = """
SELECT seller_id, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) / count(DISTINCT user_id) AS conversion
FROM user_log WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

ITEM_CONVERSION_SQL = """
SELECT item_id, CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CASE WHEN count(*) FILTER (WHERE action_type = 0) > 0
            THEN count(*) FILTER (WHERE action_type = 2) / count(*) FILTER (WHERE action_type = 0) END
         AS purchases_per_click
FROM user_log WHERE item_id IS NOT NULL GROUP BY item_id
"""

PAIR_ACTIVITY_SPAN_SQL = f"""
SELECT user_id, seller_id AS merchant_id, min(day) AS first_day, max(day) AS last_day,
       CAST(count(DISTINCT day) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS actions
FROM (SELECT user_id, seller_id, {DAY_SQL} AS day FROM user_log) d
WHERE day IS NOT NULL
GROUP BY user_id, seller_id
"""

FESTIVAL_SHARE_BY_SELLER_SQL = f"""
SELECT seller_id, CAST(count(*) AS BIGINT) AS engagements,
       CAST(count(*) FILTER (WHERE day = '1111') AS BIGINT) AS festival_engagements,
       count(*) FILTER (WHERE day = '1111') / count(*) AS festival_share,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action_type = 2 AND day = '1111') AS BIGINT) AS festival_purchases,
       CASE WHEN count(*) FILTER (WHERE action_type = 2) > 0
            THEN count(*) FILTER (WHERE action_type = 2 AND day = '1111') / count(*) FILTER (WHERE action_type = 2)
       END AS festival_purchase_share
FROM (SELECT seller_id, action_type, {DAY_SQL} AS day FROM user_log
      WHERE action_type IS NOT NULL AND action_type <> 0 AND seller_id IS NOT NULL) d
WHERE day IS NOT NULL
GROUP BY seller_id
"""
