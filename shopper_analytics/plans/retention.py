"""Who comes back: buyers by month and seller, and items that were saved but never bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes
from .activity import DAY_SQL


def _purchase_days(log: DataFrame) -> DataFrame:
    """user_id, seller_id, day of purchases with a readable day."""
    bought = log.where(codes.is_action(codes.PURCHASE) & F.col("user_id").isNotNull())
    return bought.select("user_id", "seller_id", codes.day_of().alias("day")).where("day IS NOT NULL")


def monthly_buyer_retention(log: DataFrame) -> DataFrame:
    """cohort_month, month, cohort_buyers, buyers, retention.

    A shopper belongs to the month of their first purchase. Every month from a
    cohort's own to the last with any purchase has a row, also one in which
    nobody bought. All but the first grouping, which gives each shopper's
    months, works on at most 78 pairs of months.
    """
    months = _purchase_days(log).groupBy("user_id").agg(F.collect_set(F.substring("day", 1, 2)).alias("months"))
    pairs = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = pairs.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers"))
    last = F.max(F.max("month")).over(Window.partitionBy())
    own = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers")))
    cohorts = counts.groupBy("cohort_month").agg(own.alias("cohort_buyers"), last.alias("last"))
    number = F.explode(F.sequence(F.col("cohort_month").cast("int"), F.col("last").cast("int")))
    grid = cohorts.withColumn("number", number).select("cohort_month", F.lpad(F.col("number").cast("string"), 2, "0").alias("month"), "cohort_buyers")
    buyers = F.coalesce("buyers", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_buyers", buyers.alias("buyers"), (buyers / F.col("cohort_buyers")).alias("retention")
    )


def seller_returning_buyers(log: DataFrame) -> DataFrame:
    """seller_id, buyers, returning_buyers, return_rate, mean_days_to_return.

    A returning buyer has purchases at the seller on two days or more. Purchases
    are first gathered per shopper and seller as a set of days, at most 366, which
    also spreads a hot seller.
    """
    days = _purchase_days(log).where("seller_id IS NOT NULL").groupBy("seller_id", "user_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    first, second = (_in_leap_year(F.try_element_at("days", F.lit(i))) for i in (1, 2))
    wait = days.select("seller_id", F.datediff(second, first).alias("wait"))
    found = wait.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count("wait").alias("returning_buyers"), F.avg("wait").alias("mean_days_to_return")
    )
    rate = F.col("returning_buyers") / F.col("buyers")
    return found.select("seller_id", "buyers", "returning_buyers", rate.alias("return_rate"), "mean_days_to_return")


def _in_leap_year(day):
    return F.to_date(F.concat(F.lit("2000"), day), "yyyyMMdd")


def category_repurchase_curve(log: DataFrame) -> DataFrame:
    """cat_id, days, at_risk, returned, still_away: how long shoppers take to buy from a category again.

    A Kaplan-Meier curve: shoppers who haven't returned count as away until the
    log's last purchase. Purchases are first gathered per shopper and category as a
    set of days, then counted per category and length of wait, so a category has at
    most 366 rows where its running sums are taken.
    """
    bought = log.where(codes.is_action(codes.PURCHASE) & F.col("cat_id").isNotNull()).select("user_id", "cat_id", codes.day_of().alias("day"))
    last = bought.agg(F.max("day").alias("last")).scalar()
    days = bought.where("user_id IS NOT NULL AND day IS NOT NULL").groupBy("cat_id", "user_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    first, second = (F.try_element_at("days", F.lit(i)) for i in (1, 2))
    waits = days.select("cat_id", first.alias("first"), second.alias("second")).groupBy("cat_id", "first", "second").agg(F.count(F.lit(1)).alias("n"))
    wait = F.datediff(_in_leap_year(F.coalesce("second", last)), _in_leap_year(F.col("first")))
    returned = F.coalesce(F.sum(F.when(F.col("second").isNotNull(), F.col("n"))), F.lit(0))
    counts = waits.groupBy("cat_id", wait.alias("days")).agg(F.sum("n").alias("n"), returned.alias("returned"))
    at_risk = F.sum("n").over(Window.partitionBy("cat_id").orderBy(F.desc("days")))
    rows = counts.withColumn("at_risk", at_risk).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("cat_id").orderBy("days"))
    return rows.select("cat_id", "days", "at_risk", "returned", still_away.alias("still_away"))


def saved_but_never_bought(log: DataFrame) -> DataFrame:
    """user_id, item_id, carts, favourites, last_day of items a shopper saved and never bought.

    One grouping by shopper and item, pre-summed in each task.
    """
    saved = F.col("action_type").isin(codes.CART, codes.FAVOURITE)
    rows = log.where((saved | codes.is_action(codes.PURCHASE)) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    counts = rows.groupBy("user_id", "item_id").agg(
        F.count_if(F.col("action_type") == codes.CART).alias("carts"),
        F.count_if(F.col("action_type") == codes.FAVOURITE).alias("favourites"),
        F.max(F.when(saved, codes.day_of())).alias("last_day"),
        F.count_if(F.col("action_type") == codes.PURCHASE).alias("purchases"),
    )
    return counts.where("purchases = 0").drop("purchases")


_PURCHASES_SQL = f"""(SELECT DISTINCT user_id, seller_id, {DAY_SQL} AS day FROM user_log
                      WHERE action_type = 2 AND user_id IS NOT NULL AND {DAY_SQL} IS NOT NULL)"""

MONTHLY_BUYER_RETENTION_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, left(day, 2) AS month FROM {_PURCHASES_SQL} p),
first AS (SELECT user_id, min(month) AS cohort_month FROM bought GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_buyers FROM first GROUP BY cohort_month),
months AS (SELECT lpad(CAST(m AS VARCHAR), 2, '0') AS month FROM range(1, 13) r(m)),
counts AS (SELECT cohort_month, month, count(*) AS buyers FROM bought JOIN first USING (user_id) GROUP BY ALL)
SELECT s.cohort_month, m.month, s.cohort_buyers, coalesce(c.buyers, 0) AS buyers,
       coalesce(c.buyers, 0) / s.cohort_buyers AS retention
FROM sizes s JOIN months m ON m.month BETWEEN s.cohort_month AND (SELECT max(month) FROM bought)
LEFT JOIN counts c ON c.cohort_month = s.cohort_month AND c.month = m.month
"""

SELLER_RETURNING_BUYERS_SQL = f"""
WITH numbered AS (SELECT seller_id, user_id, strptime('2000' || day, '%Y%m%d') AS day,
                         row_number() OVER (PARTITION BY seller_id, user_id ORDER BY day) AS n
                  FROM {_PURCHASES_SQL} p WHERE seller_id IS NOT NULL),
waits AS (SELECT seller_id, user_id, date_diff('day', min(day) FILTER (WHERE n = 1), min(day) FILTER (WHERE n = 2)) AS wait
          FROM numbered GROUP BY ALL)
SELECT seller_id, count(*) AS buyers, count(wait) AS returning_buyers, count(wait) / count(*) AS return_rate,
       avg(wait) AS mean_days_to_return
FROM waits GROUP BY seller_id
"""

SAVED_BUT_NEVER_BOUGHT_SQL = f"""
SELECT user_id, item_id, count(*) FILTER (WHERE action_type = 1) AS carts, count(*) FILTER (WHERE action_type = 3) AS favourites,
       max({DAY_SQL}) FILTER (WHERE action_type IN (1, 3)) AS last_day
FROM user_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
HAVING count(*) FILTER (WHERE action_type IN (1, 3)) > 0 AND count(*) FILTER (WHERE action_type = 2) = 0
"""

CATEGORY_REPURCHASE_CURVE_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, cat_id, strptime('2000' || {DAY_SQL}, '%Y%m%d') AS day FROM user_log
                WHERE action_type = 2 AND cat_id IS NOT NULL AND {DAY_SQL} IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY cat_id, user_id ORDER BY day) AS n FROM bought WHERE user_id IS NOT NULL),
waits AS (SELECT cat_id, user_id, count(*) > 1 AS back,
                 date_diff('day', min(day), coalesce(min(day) FILTER (WHERE n = 2), (SELECT max(day) FROM bought))) AS wait
          FROM numbered GROUP BY ALL),
lengths AS (SELECT cat_id, wait AS days, count(*) AS returned FROM waits WHERE back GROUP BY ALL),
counts AS (SELECT l.cat_id, l.days, count(*) AS at_risk, any_value(l.returned) AS returned
           FROM lengths l JOIN waits w ON w.cat_id = l.cat_id AND w.wait >= l.days GROUP BY ALL)
SELECT c.cat_id, CAST(c.days AS INT) AS days, c.at_risk, c.returned, product(1 - e.returned / e.at_risk) AS still_away
FROM counts c JOIN counts e ON e.cat_id = c.cat_id AND e.days <= c.days GROUP BY ALL
"""
