"""Hand-worked answers on a 15-row log with repeats, null actions and conflicting profiles."""

from pyspark.sql import functions as F

from shopper_analytics import schemas
from shopper_analytics.plans import demographics, features, popularity, profiles

from .edge_data import frames


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_items_counts_engagements_and_breaks_ties_by_id(spark):
    log, *_ = frames(spark)
    got = rows(popularity.top_items(log).orderBy("rank"))
    assert got == [(1, 10, 3), (2, 12, 3), (3, 9, 2), (4, 11, 2), (5, 14, 2)]


def test_top_items_keep_zero_adds_click_only_items(spark):
    log, *_ = frames(spark)
    got = rows(popularity.top_items(log, keep_zero=True).orderBy("rank"))
    assert got[-1] == (6, 13, 0)
    assert len(got) == 6


def test_top_items_k_smaller_and_larger_than_key_count(spark):
    log, *_ = frames(spark)
    assert rows(popularity.top_items(log, k=2).orderBy("rank")) == [(1, 10, 3), (2, 12, 3)]
    assert len(rows(popularity.top_items(log, k=1000))) == 5
    assert rows(popularity.top_items(log, k=0)) == []


def test_top_items_of_empty_log(spark):
    empty = spark.createDataFrame([], schemas.USER_LOG)
    assert rows(popularity.top_items(empty)) == []


def test_young_sellers_count_null_actions_and_repeated_profiles(spark):
    log, info, *_ = frames(spark)
    got = rows(popularity.top_sellers_young(log, info).orderBy("rank"))
    assert got == [(1, 100, 6), (2, 200, 3)]


def test_young_sellers_without_unknown_actions(spark):
    log, info, *_ = frames(spark)
    got = rows(popularity.top_sellers_young(log, info, count_unknown=False).orderBy("rank"))
    assert got == [(1, 100, 5), (2, 200, 3)]


def test_young_sellers_match_a_plain_join(spark):
    log, info, *_ = frames(spark)
    young = info.where(F.col("age_range").isin(1, 2, 3))
    plain = (
        log.join(young, "user_id")
        .where(~F.col("action_type").eqNullSafe(0))
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )
    fast = popularity.seller_popularity_among(log, young)
    assert sorted(rows(fast)) == sorted(rows(plain))


def test_gender_share_counts_distinct_buyer_gender_pairs(spark):
    log, info, *_ = frames(spark)
    got = sorted(rows(demographics.buyer_gender_share(log, info)))
    assert got == [(0, 3, 0.6), (1, 2, 0.4)]


def test_age_code_share_keeps_codes_seven_and_eight_apart(spark):
    log, info, *_ = frames(spark)
    got = sorted(rows(demographics.buyer_age_code_share(log, info)))
    assert got == [(1, 1, 0.2), (2, 1, 0.2), (3, 1, 0.2), (7, 1, 0.2), (8, 1, 0.2)]


def test_age_band_share_merges_codes_seven_and_eight(spark):
    log, info, *_ = frames(spark)
    got = sorted(rows(demographics.buyer_age_band_share(log, info)))
    assert got == [("<18", 1, 0.2), (">=50", 2, 0.4), ("[18,24]", 1, 0.2), ("[25,29]", 1, 0.2)]


def test_shares_ignore_invalid_age_codes_and_count_conflicts_twice(spark):
    log = spark.createDataFrame(
        [(1, 1, 1, 1, 1, "1111", 2), (2, 1, 1, 1, 1, "1111", 2), (3, 1, 1, 1, 1, "1111", 2)],
        schemas.USER_LOG,
    )
    info = spark.createDataFrame([(1, 9, 0), (2, 12, 1), (3, 2, 0), (3, 5, 1)], schemas.USER_INFO)
    assert sorted(rows(demographics.buyer_age_code_share(log, info))) == [(2, 1, 0.5), (5, 1, 0.5)]
    assert sorted(rows(demographics.buyer_gender_share(log, info))) == [(0, 2, 0.5), (1, 2, 0.5)]


def test_shares_of_no_buyers_are_empty(spark):
    log = spark.createDataFrame([(1, 1, 1, 1, 1, "1111", 0)], schemas.USER_LOG)
    _, info, *_ = frames(spark)
    assert rows(demographics.buyer_gender_share(log, info)) == []


def test_share_rounds_half_up_exactly(spark):
    from shopper_analytics.functions.codes import round_half_up

    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (0, 5), (5, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up("n", "d")).collect()]
    big = spark.createDataFrame([(10**12 + 5 * 10**7, 2 * 10**12)], "n long, d long")
    assert big.select(round_half_up("n", "d")).first()[0] == 0.5
    assert got == [0.0713, 0.3333, 0.6667, 0.0, 1.0, None]


def test_pair_features_fill_missing_values_and_repeat_for_profiles(spark):
    log, info, train, _ = frames(spark)
    got = sorted(rows(features.pair_features_train(train, log, info)))
    assert got == sorted(
        [
            (1, 100, 1, 1, 0, 3, 1, 2, 0),
            (2, 200, 0, 2, 1, 1, 0, 1, 0),
            (2, 200, 0, 2, 1, 1, 0, 1, 0),
            (3, 100, 0, 3, 2, 0, 0, 0, 0),
            (7, 400, 1, 0, 0, 1, 0, 1, 0),
            (8, 400, 0, 0, 0, 2, 0, 1, 1),
            (9, 999, 0, 4, 1, 0, 0, 0, 0),
        ]
    )


def test_pair_features_of_test_pairs_drop_the_empty_score(spark):
    log, info, _, test = frames(spark)
    df = features.pair_features_test(test, log, info)
    assert df.columns == ["user_id", "merchant_id", *schemas.FEATURE_COLUMNS]
    assert df.count() == 7


def test_log_count_is_sum_of_type_counts_for_listed_codes(spark, data_root):
    from shopper_analytics.sources import tables

    log = tables.user_log(spark, f"{data_root}/odd").where(F.col("action_type").isin(0, 1, 2, 3))
    counts = features.pair_action_counts(log)
    bad = counts.where(F.col("log_count") != F.col("cart_count") + F.col("buy_count") + F.col("collect_count"))
    assert bad.count() == 0


def test_profile_conflicts_tell_repeats_from_conflicts(spark):
    info = spark.createDataFrame(
        [(1, 1, 0), (1, 1, 0), (2, 3, None), (2, 3, None), (2, 4, 1), (3, 5, 1)], schemas.USER_INFO
    )
    got = sorted(rows(profiles.profile_conflicts(info)))
    assert got == [(1, 2, 1, False), (2, 3, 2, True)]
    summary = profiles.profile_completeness(info).first().asDict()
    assert summary["profile_rows"] == 6
    assert summary["users"] == 3
    assert summary["repeated_users"] == 2
    assert summary["conflicting_users"] == 1
    assert summary["unknown_gender_rows"] == 2


def test_results_survive_repartitioning(spark):
    log, info, *_ = frames(spark)
    a = sorted(rows(popularity.top_sellers_young(log, info)))
    b = sorted(rows(popularity.top_sellers_young(log.repartition(7), info.repartition(3))))
    assert a == b
