"""The small building blocks on the hand-built tables."""

from pyspark.sql import functions as F

from shopper_analytics import schemas
from shopper_analytics.functions import codes, text
from shopper_analytics.operators import aggregates, filters, joins, ranking
from shopper_analytics.plans import reports
from shopper_analytics.sources.sql import sql_over_views

from .edge_data import frames


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_projection_and_filters(spark):
    log, info, *_ = frames(spark)
    assert filters.project_actions(log).columns == ["user_id", "merchant_id", "action_type"]
    assert filters.filter_engagements(log).count() == 12
    assert filters.filter_engagements(log, count_unknown=True).count() == 13
    assert filters.filter_action(log, codes.PURCHASE).count() == 9
    assert sorted(r[0] for r in filters.filter_age_cohort(info).collect()) == [1, 2, 2, 3]
    assert filters.filter_known_gender(info).count() == 7
    assert sorted(r[0] for r in filters.filter_known_age(info).collect()) == [1, 2, 2, 3, 4, 5, 9]


def test_fill_missing_only_touches_named_columns(spark):
    df = spark.createDataFrame([(1, None, None)], "a long, b int, c int")
    assert rows(filters.fill_missing(df, ["b"])) == [(1, 0, None)]


def test_joins_keep_or_drop_shoppers_as_stated(spark):
    log, info, train, _ = frames(spark)
    joined = joins.join_log_profiles(log, info)
    assert joined.columns == [*schemas.LOG_COLUMNS, "age_range", "gender"]
    # user 2 has two profile rows, user 8 none: 15 actions - 2 of user 8 + 2 extra of user 2
    assert joined.count() == 15
    with_profile = joins.attach_profile(train, info)
    assert with_profile.count() == 7
    assert with_profile.where("user_id = 8").first()["age_range"] is None
    counts = spark.createDataFrame([(1, 100, 3)], "user_id long, merchant_id long, n long")
    attached = joins.attach_pair_counts(train, counts)
    assert attached.where("n IS NOT NULL").count() == 1 and attached.count() == 6


def test_buyer_profile_rows_are_distinct_per_attribute(spark):
    log, info, *_ = frames(spark)
    got = rows(joins.buyer_profiles(log, info, ["gender"]))
    assert got == [(1, 0), (2, 1), (3, 2), (4, 0), (5, 1), (6, 0), (7, None)]


def test_counts_distinct_rows_and_bands(spark):
    log, info, *_ = frames(spark)
    assert rows(aggregates.value_counts(info, "gender")) == sorted([(0, 3), (1, 4), (2, 1), (None, 1)], key=str)
    assert aggregates.distinct_rows(info, ["user_id", "age_range"]).count() == 8
    code_counts = spark.createDataFrame([(1, 4), (7, 2), (8, 3), (0, 9)], "age_range int, buyers long")
    assert rows(aggregates.merge_age_bands(code_counts)) == [("<18", 4), (">=50", 5)]
    zeros = aggregates.popularity_with_zeros(log, "item_id")
    assert rows(zeros.where("popularity = 0")) == [(13, 0)]


def test_shares_within_groups(spark):
    counts = spark.createDataFrame([(1, 0, 1), (1, 1, 2), (2, 0, 5)], "seller_id long, gender int, buyers long")
    got = rows(aggregates.share_of_total(counts, "buyers", within=["seller_id"]))
    assert got == [(1, 0, 1, 0.3333), (1, 1, 2, 0.6667), (2, 0, 5, 1.0)]


def test_sorting_ranking_and_preview(spark):
    counts = spark.createDataFrame([(5, 2), (3, 2), (9, 7), (1, 1)], "item_id long, popularity long")
    assert [r[0] for r in ranking.sort_by_popularity(counts, "item_id").collect()] == [9, 3, 5, 1]
    assert [r[0] for r in ranking.top_k(counts, "item_id", k=2).collect()] == [9, 3]
    ranked = ranking.ordinal_rank(ranking.top_k(counts, "item_id", k=3), "item_id")
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(1, 9, 7), (2, 3, 2), (3, 5, 2)]
    per_group = ranking.top_k_per_group(
        counts.withColumn("g", F.col("item_id") % 2), "g", "item_id", k=1
    )
    assert rows(per_group) == [(1, 1, 9, 7)]
    assert [r[0] for r in ranking.preview(counts, 2, [F.col("item_id").asc()]).collect()] == [1, 3]


def test_day_parsing(spark):
    stamps = ["0511", " 1111", "1131", "0229", "0230", "", "511", "2026-11-11", "11/11", "0000", None, "1112 "]
    df = spark.createDataFrame([(s,) for s in stamps], "time_stamp string")
    got = [r[0] for r in df.select(codes.day_of()).collect()]
    assert got == ["0511", "1111", None, "0229", None, None, None, None, None, None, None, "1112"]


def test_strict_integer_parsing(spark):
    values = ["12", "+7", "-5", "1e3", "3.0", "abc", "NULL", "\\N", "１３", "", "99999999999999999999", "2147483648"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(text.parse_integer("v", "bigint"), text.parse_integer("v", "int")).collect()]
    assert [g[0] for g in got] == [12, 7, -5, None, None, None, None, None, None, None, None, 2147483648]
    assert got[-1][1] is None


def test_format_shares_labels_in_words(spark):
    shares = spark.createDataFrame([(0, 3, 0.6), (1, 2, 0.4)], "gender int, buyers long, proportion double")
    assert rows(reports.format_shares(shares, "gender")) == [("female", 3, 0.6, "0.6000"), ("male", 2, 0.4, "0.4000")]


def test_sql_over_views_leaves_the_sessions_own_views_alone(spark):
    spark.range(3).createOrReplaceTempView("kept_view")
    found = sql_over_views(spark, "SELECT count(*) AS n FROM kept_view JOIN passing_view USING (id)", kept_view=spark.range(5), passing_view=spark.range(9))
    assert found.first()["n"] == 5
    assert spark.table("kept_view").count() == 3
    assert not spark.catalog.tableExists("passing_view")
