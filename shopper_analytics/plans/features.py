"""Shopper-merchant pair features and repeat-buyer rates of the labelled pairs.

A pair's features are the shopper's age code and gender from the profile
(0 when missing) and four counts of the shopper's actions at the merchant:
engagements (``log_count``), carts, purchases and favourites. A pair whose
shopper has k profile rows appears k times; a pair with none appears once.

Scale notes: the log is reduced to one row per (shopper, merchant) in a
single partial-plus-final aggregate before any join, and that aggregate's
hash partitioning on the pair key is reused by the join with the pairs.
Repeat-rate breakdowns pre-aggregate the pairs per shopper before they meet
the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codes
from ..operators import aggregates, filters, joins, ranking
from .activity import DAY_SQL, pair_activity_span


def pair_action_counts(log: DataFrame) -> DataFrame:
    """user_id, merchant_id, log_count, cart_count, buy_count, collect_count over engagements."""
    return aggregates.pair_action_counts(log)


def pair_features(pairs: DataFrame, log: DataFrame, info: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Pairs with age_range, gender and the four action counts; missing values become 0.

    ``pairs`` keeps its own columns (label for labelled pairs); a missing
    gender reads as 0, the code for female, and other codes pass through.
    ``counts`` may hold precomputed pair counts (see ``shared_pair_counts``).
    """
    keep = [c for c in pairs.columns if c != "prob"]
    if counts is None:
        counts = aggregates.pair_action_counts(log)
    with_counts = joins.attach_pair_counts(pairs.select(*keep), counts)
    with_profile = joins.attach_profile(with_counts, info)
    filled = filters.fill_missing(with_profile, schemas.FEATURE_COLUMNS, 0)
    return filled.select(*keep, *schemas.FEATURE_COLUMNS)


def pair_features_train(train: DataFrame, log: DataFrame, info: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """user_id, merchant_id, label and the six features for every labelled pair."""
    return pair_features(train.select("user_id", "merchant_id", "label"), log, info, counts)


def pair_features_test(test: DataFrame, log: DataFrame, info: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """user_id, merchant_id and the six features for every pair to score."""
    return pair_features(test.select("user_id", "merchant_id"), log, info, counts)


def shared_pair_counts(train: DataFrame, test: DataFrame, log: DataFrame, materialize=None) -> DataFrame:
    """Pair counts for just the labelled and the to-be-scored pairs, computed from one log pass.

    Jobs that build both feature tables share this, so the log is aggregated
    once; ``materialize`` (e.g. ``session.cut_lineage``) stores the small
    result so later actions do not rescan the log.
    """
    keys = (
        train.select("user_id", "merchant_id")
        .unionByName(test.select("user_id", "merchant_id"))
        .distinct()
    )
    counts = aggregates.pair_action_counts(log).join(keys, ["user_id", "merchant_id"], "left_semi")
    return materialize(counts) if materialize is not None else counts


def feature_array(cols=schemas.FEATURE_COLUMNS):
    return F.array(*[F.col(c).cast("double") for c in cols])


def pair_feature_vectors(features: DataFrame) -> DataFrame:
    """user_id, merchant_id, label (double), features (six doubles) of rows with a label."""
    return features.where(F.col("label").isNotNull()).select(
        "user_id",
        "merchant_id",
        F.col("label").cast("double").alias("label"),
        feature_array().alias("features"),
    )


PREVIEW_ORDER = ["user_id", "merchant_id", "label", "age_range", "gender"]


def preview_pair_features(features: DataFrame, n: int = 5) -> DataFrame:
    """The first n feature rows in a repeatable order (a top-n, not a full sort)."""
    return ranking.preview(features, n, [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER])


def pairs_without_activity(train: DataFrame, test: DataFrame, log: DataFrame) -> DataFrame:
    """source, user_id, merchant_id, copies for pairs with no log row at that merchant."""
    pairs = (
        train.select(F.lit("train").alias("source"), "user_id", "merchant_id")
        .unionByName(test.select(F.lit("test").alias("source"), "user_id", "merchant_id"))
        .groupBy("source", "user_id", "merchant_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    seen = log.select("user_id", F.col("seller_id").alias("merchant_id")).distinct()
    return pairs.join(seen, ["user_id", "merchant_id"], "left_anti").select(
        "source", "user_id", "merchant_id", "copies"
    )


SEASON_END = "1112"


def _mmdd_date(day):
    """The MMDD text as a date in a leap year, so that 0229 is a day too."""
    return F.make_date(F.lit(2000), F.substring(day, 1, 2).cast("int"), F.substring(day, 3, 2).cast("int"))


def pair_recency(train: DataFrame, test: DataFrame, log: DataFrame, season_end: str = SEASON_END) -> DataFrame:
    """source, user_id, merchant_id, last_day, days_to_season_end for every distinct pair.

    last_day is the pair's latest readable log day at that merchant (any
    action); days_to_season_end counts days from it to ``season_end`` and is
    null for pairs with no readable day.
    """
    pairs = (
        train.select(F.lit("train").alias("source"), "user_id", "merchant_id")
        .unionByName(test.select(F.lit("test").alias("source"), "user_id", "merchant_id"))
        .distinct()
    )
    last = pair_activity_span(log).select("user_id", "merchant_id", "last_day")
    joined = pairs.join(last, ["user_id", "merchant_id"], "left")
    days = F.datediff(_mmdd_date(F.lit(season_end)), _mmdd_date(F.col("last_day")))
    return joined.select(
        "source",
        "user_id",
        "merchant_id",
        "last_day",
        F.when(F.col("last_day").isNotNull(), days).alias("days_to_season_end"),
    )


def _labelled(train: DataFrame) -> DataFrame:
    return train.where(F.col("label").isin(0, 1))


def merchant_repeat_rate(train: DataFrame) -> DataFrame:
    """merchant_id, pairs, repeat_buyers, repeat_rate over pairs labelled 0 or 1."""
    return (
        _labelled(train)
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("label") == 1).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("pairs"))
    )


def repeat_rate_by_age_band(train: DataFrame, info: DataFrame) -> DataFrame:
    """age_band, pairs, repeat_buyers, repeat_rate; no profile or an unknown code is 'unknown'.

    Pairs are summed per shopper first; each shopper's sums then count once
    per profile row of that shopper.
    """
    per_user = (
        _labelled(train)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("label") == 1).alias("repeat_buyers"),
        )
    )
    banded = per_user.join(info.select("user_id", "age_range"), "user_id", "left").withColumn(
        "age_band", codes.age_band("age_range", other=codes.UNKNOWN_BAND)
    )
    return (
        banded.groupBy("age_band")
        .agg(
            F.sum("pairs").cast("long").alias("pairs"),
            F.sum("repeat_buyers").cast("long").alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("pairs"))
    )


def repeat_rate_by_activity(train: DataFrame, log: DataFrame, cap: int = 3) -> DataFrame:
    """purchase_bucket, favourite_bucket, pairs, repeat_buyers, repeat_rate.

    Buckets are the shopper's purchases and favourites at the merchant, each
    capped at ``cap``.
    """
    a = F.col("action_type")
    counts = (
        log.where(a.isin(codes.PURCHASE, codes.FAVOURITE))
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
        .agg(
            F.count_if(a == codes.PURCHASE).alias("purchases"),
            F.count_if(a == codes.FAVOURITE).alias("favourites"),
        )
    )
    per_pair = (
        _labelled(train)
        .groupBy("user_id", "merchant_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("label") == 1).alias("repeat_buyers"),
        )
    )
    bucketed = per_pair.join(counts, ["user_id", "merchant_id"], "left").select(
        F.least(F.coalesce("purchases", F.lit(0)), F.lit(cap)).cast("int").alias("purchase_bucket"),
        F.least(F.coalesce("favourites", F.lit(0)), F.lit(cap)).cast("int").alias("favourite_bucket"),
        "pairs",
        "repeat_buyers",
    )
    return (
        bucketed.groupBy("purchase_bucket", "favourite_bucket")
        .agg(
            F.sum("pairs").cast("long").alias("pairs"),
            F.sum("repeat_buyers").cast("long").alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("pairs"))
    )


PAIR_ACTION_COUNTS_SQL = """
SELECT user_id, seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS log_count,
       CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS cart_count,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS buy_count,
       CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS collect_count
FROM user_log WHERE action_type IS NOT NULL AND action_type <> 0
GROUP BY user_id, seller_id
"""


def _pair_features_sql(pairs: str, keep: str) -> str:
    return f"""
WITH c AS ({PAIR_ACTION_COUNTS_SQL})
SELECT {keep}, CAST(coalesce(i.age_range, 0) AS INT) AS age_range, CAST(coalesce(i.gender, 0) AS INT) AS gender,
       coalesce(c.log_count, 0) AS log_count, coalesce(c.cart_count, 0) AS cart_count,
       coalesce(c.buy_count, 0) AS buy_count, coalesce(c.collect_count, 0) AS collect_count
FROM {pairs} p
LEFT JOIN c ON p.user_id = c.user_id AND p.merchant_id = c.merchant_id
LEFT JOIN user_info i ON p.user_id = i.user_id
"""


PAIR_FEATURES_TRAIN_SQL = _pair_features_sql("train_pairs", "p.user_id, p.merchant_id, p.label")
PAIR_FEATURES_TEST_SQL = _pair_features_sql("test_pairs", "p.user_id, p.merchant_id")

PAIR_FEATURE_VECTORS_SQL = f"""
SELECT user_id, merchant_id, CAST(label AS DOUBLE) AS label,
       [CAST(age_range AS DOUBLE), CAST(gender AS DOUBLE), CAST(log_count AS DOUBLE),
        CAST(cart_count AS DOUBLE), CAST(buy_count AS DOUBLE), CAST(collect_count AS DOUBLE)] AS features
FROM ({PAIR_FEATURES_TRAIN_SQL}) f
WHERE label IS NOT NULL
"""

PREVIEW_PAIR_FEATURES_SQL = f"""
SELECT * FROM ({PAIR_FEATURES_TRAIN_SQL}) f
ORDER BY user_id NULLS FIRST, merchant_id NULLS FIRST, label NULLS FIRST, age_range NULLS FIRST,
         gender NULLS FIRST
LIMIT 5
"""

PAIRS_WITHOUT_ACTIVITY_SQL = """
SELECT source, user_id, merchant_id, CAST(count(*) AS BIGINT) AS copies
FROM (SELECT 'train' AS source, user_id, merchant_id FROM train_pairs
      UNION ALL SELECT 'test', user_id, merchant_id FROM test_pairs) p
WHERE NOT EXISTS (SELECT 1 FROM user_log l WHERE l.user_id = p.user_id AND l.seller_id = p.merchant_id)
GROUP BY source, user_id, merchant_id
"""

MERCHANT_REPEAT_RATE_SQL = """
SELECT merchant_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE label = 1) / count(*) AS repeat_rate
FROM train_pairs WHERE label IN (0, 1) GROUP BY merchant_id
"""

REPEAT_RATE_BY_AGE_BAND_SQL = """
SELECT age_band, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE label = 1) / count(*) AS repeat_rate
FROM (SELECT p.label,
             CASE i.age_range WHEN 1 THEN '<18' WHEN 2 THEN '[18,24]' WHEN 3 THEN '[25,29]'
               WHEN 4 THEN '[30,34]' WHEN 5 THEN '[35,39]' WHEN 6 THEN '[40,49]'
               WHEN 7 THEN '>=50' WHEN 8 THEN '>=50' ELSE 'unknown' END AS age_band
      FROM train_pairs p LEFT JOIN user_info i ON p.user_id = i.user_id
      WHERE p.label IN (0, 1)) b
GROUP BY age_band
"""

REPEAT_RATE_BY_ACTIVITY_SQL = """
SELECT CAST(least(coalesce(c.purchases, 0), 3) AS INT) AS purchase_bucket,
       CAST(least(coalesce(c.favourites, 0), 3) AS INT) AS favourite_bucket,
       CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE p.label = 1) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE p.label = 1) / count(*) AS repeat_rate
FROM train_pairs p
LEFT JOIN (SELECT user_id, seller_id, count(*) FILTER (WHERE action_type = 2) AS purchases,
                  count(*) FILTER (WHERE action_type = 3) AS favourites
           FROM user_log GROUP BY user_id, seller_id) c
  ON p.user_id = c.user_id AND p.merchant_id = c.seller_id
WHERE p.label IN (0, 1)
GROUP BY 1, 2
"""

DAY_SPAN_SQL = f"""SELECT user_id, seller_id AS merchant_id, {DAY_SQL} AS day FROM user_log"""

PAIR_RECENCY_SQL = f"""
WITH pairs AS (SELECT DISTINCT 'train' AS source, user_id, merchant_id FROM train_pairs
               UNION SELECT DISTINCT 'test', user_id, merchant_id FROM test_pairs),
last AS (SELECT user_id, merchant_id, max(day) AS last_day FROM ({DAY_SPAN_SQL}) s GROUP BY ALL)
SELECT p.source, p.user_id, p.merchant_id, l.last_day,
       CAST(date_diff('day', make_date(2000, CAST(substr(l.last_day, 1, 2) AS INTEGER),
                                       CAST(substr(l.last_day, 3, 2) AS INTEGER)),
                      DATE '2000-11-12') AS INTEGER) AS days_to_season_end
FROM pairs p LEFT JOIN last l ON p.user_id = l.user_id AND p.merchant_id = l.merchant_id
"""
