"""Jobs over a folder of the project's parquet tables: each takes (spark, data_dir).

These wire the plans to the stored tables; the plans themselves take
DataFrames and know nothing of where the data lives.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from . import schemas, session

from .operators import joins
from .plans import (
    activity, approx, categories, dashboard, delivery, demographics, features, ingest, model_checks, models, next_buyers, popularity, profiles, quality,
    recommendations, reports, retention, segments,
)
from .sources import sinks, tables
from .streaming import io as stream_io
from .streaming import jobs as stream_jobs


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.item_popularity(tables.user_log(spark, data_dir))


def item_popularity_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.item_popularity_with_zeros(tables.user_log(spark, data_dir))


def seller_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.seller_popularity(tables.user_log(spark, data_dir))


def top_items_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return popularity.top_items(tables.user_log(spark, data_dir), k)


def top_sellers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return popularity.top_sellers(tables.user_log(spark, data_dir), k)


def top_categories(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return popularity.top_categories(tables.user_log(spark, data_dir), k)


def top_brands(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return popularity.top_brands(tables.user_log(spark, data_dir), k)


def top_sellers_young_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return popularity.top_sellers_young(
        tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), k=k
    )


def top_items_per_seller(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return popularity.top_items_per_seller(tables.user_log(spark, data_dir), k)


def top_items_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return popularity.top_items_per_category(tables.user_log(spark, data_dir), k)


def festival_share_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.festival_share_by_seller(tables.user_log(spark, data_dir))


def top_sellers_per_age_band(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return popularity.top_sellers_per_age_band(
        tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), k
    )


def top_sellers_per_gender(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return popularity.top_sellers_per_gender(
        tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), k
    )


def _log_info(spark: SparkSession, data_dir: str):
    return tables.user_log(spark, data_dir), tables.user_info(spark, data_dir)


def buyer_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.buyer_gender_share(*_log_info(spark, data_dir))


def buyer_gender_share_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender split written as SQL over the named views user_log and user_info."""
    return demographics.buyer_shares_sql(
        spark, *_log_info(spark, data_dir), demographics.BUYER_GENDER_SHARE_SQL
    )


def buyer_age_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.buyer_age_code_share(*_log_info(spark, data_dir))


def buyer_age_code_share_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.buyer_shares_sql(
        spark, *_log_info(spark, data_dir), demographics.BUYER_AGE_CODE_SHARE_SQL
    )


def buyer_age_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.buyer_age_band_share(*_log_info(spark, data_dir))


def seller_buyer_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.seller_buyer_gender_share(*_log_info(spark, data_dir))


def seller_buyer_age_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.seller_buyer_age_band_share(*_log_info(spark, data_dir))


def buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.buyer_profiles(*_log_info(spark, data_dir))


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.distinct_buyers(tables.user_log(spark, data_dir))


def profile_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_code_counts(tables.user_info(spark, data_dir))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_conflicts(tables.user_info(spark, data_dir))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_completeness(tables.user_info(spark, data_dir))


def users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.users_without_profile(*_log_info(spark, data_dir))


def log_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_log_profiles(*_log_info(spark, data_dir))


def action_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.action_type_counts(tables.user_log(spark, data_dir))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_action_counts(tables.user_log(spark, data_dir))


def daily_seller_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_seller_engagements(tables.user_log(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_summary(tables.user_log(spark, data_dir))


def seller_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.seller_conversion(tables.user_log(spark, data_dir))


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.item_conversion(tables.user_log(spark, data_dir))


def pair_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.pair_activity_span(tables.user_log(spark, data_dir))


def repeated_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_log_rows(tables.user_log(spark, data_dir))


def log_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.log_field_quality(tables.user_log(spark, data_dir))


def pair_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pair_action_counts(tables.user_log(spark, data_dir))


def pair_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    log, info = _log_info(spark, data_dir)
    return features.pair_features_train(tables.train_pairs(spark, data_dir), log, info)


def pair_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    log, info = _log_info(spark, data_dir)
    return features.pair_features_test(tables.test_pairs(spark, data_dir), log, info)


def pair_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pair_feature_vectors(pair_features_train(spark, data_dir))


def preview_pair_features(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return features.preview_pair_features(pair_features_train(spark, data_dir), n)


def pairs_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pairs_without_activity(
        tables.train_pairs(spark, data_dir),
        tables.test_pairs(spark, data_dir),
        tables.user_log(spark, data_dir),
    )


def merchant_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.merchant_repeat_rate(tables.train_pairs(spark, data_dir))


def repeat_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.repeat_rate_by_age_band(
        tables.train_pairs(spark, data_dir), tables.user_info(spark, data_dir)
    )


def repeat_rate_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.repeat_rate_by_activity(
        tables.train_pairs(spark, data_dir), tables.user_log(spark, data_dir)
    )


def _materialize(df: DataFrame) -> DataFrame:
    return session.cut_lineage(df)


def _keep(df: DataFrame) -> DataFrame:
    """Keep a small intermediate in executor memory (spilling to disk) for a job's later actions.

    Lost blocks are recomputed from lineage, so this only saves work.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _fit_split(spark: SparkSession, data_dir: str, which, counts=None):
    log, info = _log_info(spark, data_dir)
    train = features.pair_features_train(tables.train_pairs(spark, data_dir), log, info, counts)
    return models.fit_on_split(train, which=which, materialize=_materialize)


def _model_inputs(spark: SparkSession, data_dir: str, which):
    """A model fitted on the split, and the test feature rows, from one pass over the log."""
    log, info = _log_info(spark, data_dir)
    train_pairs, test_pairs = tables.train_pairs(spark, data_dir), tables.test_pairs(spark, data_dir)
    counts = features.shared_pair_counts(train_pairs, test_pairs, log, _keep)
    fitted = _fit_split(spark, data_dir, which, counts)
    return fitted, features.pair_features_test(test_pairs, log, info, counts)


def train_holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.7, seed: int = 1) -> DataFrame:
    return models.split_rows(pair_features_train(spark, data_dir), fraction, seed)


def repeat_buyer_lr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fit_split(spark, data_dir, [models.LOGISTIC])
    return models.model_weights(fitted.logistic, models.LOGISTIC)


def repeat_buyer_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fit_split(spark, data_dir, [models.SVM])
    return models.model_weights(fitted.svm, models.SVM)


def repeat_buyer_lr_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, test = _model_inputs(spark, data_dir, [models.LOGISTIC])
    return models.predictions(fitted.logistic, test)


def repeat_buyer_svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, test = _model_inputs(spark, data_dir, [models.SVM])
    return models.predictions(fitted.svm, test)


def repeat_buyer_lr_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, test = _model_inputs(spark, data_dir, [models.LOGISTIC])
    return models.probabilities(fitted.logistic, test)


def repeat_buyer_lr_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lr_holdout_metrics(_fit_split(spark, data_dir, [models.LOGISTIC]))


def repeat_buyer_svm_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.svm_holdout_error(_fit_split(spark, data_dir, [models.SVM]))


def repeat_buyer_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_comparison(_fit_split(spark, data_dir, [models.LOGISTIC, models.SVM]))


def repeat_buyer_lr_scores_all(spark: SparkSession, data_dir: str) -> DataFrame:
    log, info = _log_info(spark, data_dir)
    train_pairs, test_pairs = tables.train_pairs(spark, data_dir), tables.test_pairs(spark, data_dir)
    counts = features.shared_pair_counts(train_pairs, test_pairs, log, _keep)
    model = models.fit_all_logistic(features.pair_features_train(train_pairs, log, info, counts))
    return models.probabilities(model, features.pair_features_test(test_pairs, log, info, counts))


def repeat_buyer_svm_weights_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_weights(models.fit_all_svm(pair_features_train(spark, data_dir)))


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.parse_log_lines(tables.raw_lines(spark, data_dir))


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.quarantine_log_lines(tables.raw_lines(spark, data_dir))


def parse_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.parse_profile_lines(tables.raw_lines(spark, data_dir))


def infer_delivery_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.infer_delivery_schema(tables.raw_lines(spark, data_dir))


def top_items_from_text(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return delivery.top_items_from_text(tables.raw_lines(spark, data_dir), k)


def top_sellers_young_from_delivery(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return delivery.top_sellers_young_from_delivery(tables.raw_lines(spark, data_dir), k)


def _delivery_tables(spark: SparkSession, data_dir: str):
    """Durable table locations for one delivery folder, under the shared checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    root = session.durable_path(spark, "delivery-loads", tag)
    return os.path.join(root, "actions"), os.path.join(root, "quarantine")


def ingest_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    table, quarantine = _delivery_tables(spark, data_dir)
    return ingest.ingest_log_delivery(tables.raw_lines(spark, data_dir), table, quarantine).loaded


def ranking_report_lines(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.ranking_report_lines(top_items_report(spark, data_dir, k), "item_id")


def buyer_share_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    log, info = _log_info(spark, data_dir)
    return reports.buyer_share_report_lines(
        demographics.buyer_gender_share(log, info), demographics.buyer_age_band_share(log, info)
    )


# Bump when a streaming query's plan or state changes: a checkpoint written by
# another plan cannot be resumed, so each plan version keeps its own folders.
STREAM_PLAN_VERSION = 2


def _stream_paths(spark: SparkSession, data_dir: str, name: str):
    """Checkpoint and output folders of one streaming job over one data folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    root = session.durable_path(spark, "streams", f"{name}-v{STREAM_PLAN_VERSION}", tag)
    return os.path.join(root, "checkpoint"), os.path.join(root, "output")


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_io.stream_files(spark, tables.table_path(data_dir, "user_log"), schemas.USER_LOG)


def stream_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "item_popularity")
    stream_jobs.run_to_end(stream_jobs.start_item_popularity(_log_stream(spark, data_dir), checkpoint, output))
    return stream_jobs.read_item_popularity(spark, output)


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "top_items")
    stream_jobs.run_to_end(stream_jobs.start_top_items(_log_stream(spark, data_dir), checkpoint, output))
    return stream_jobs.read_top_items(spark, output)


def stream_top_sellers_young(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "top_sellers_young")
    query = stream_jobs.start_top_sellers_young(
        _log_stream(spark, data_dir), tables.user_info(spark, data_dir), checkpoint, output
    )
    stream_jobs.run_to_end(query)
    return stream_jobs.read_top_sellers(spark, output)


def stream_buyer_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "buyer_gender_share")
    query = stream_jobs.start_buyer_gender_share(
        _log_stream(spark, data_dir), tables.user_info(spark, data_dir), checkpoint, output
    )
    stream_jobs.run_to_end(query)
    return stream_jobs.read_gender_shares(spark, output)


def stream_daily_seller_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "daily_seller_engagements")
    stream_jobs.run_to_end(
        stream_jobs.start_daily_seller_engagements(_log_stream(spark, data_dir), checkpoint, output)
    )
    return stream_jobs.read_daily_seller_engagements(spark, output)


def stream_pair_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "pair_action_counts")
    stream_jobs.run_to_end(stream_jobs.start_pair_action_counts(_log_stream(spark, data_dir), checkpoint, output))
    return stream_jobs.read_pair_action_counts(spark, output)


def stream_ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "ingest_log_lines")
    table = os.path.join(output, "actions")
    quarantine = os.path.join(output, "quarantine")
    raw = stream_io.stream_files(spark, tables.table_path(data_dir, "raw_lines"), schemas.RAW_LINES)
    stream_jobs.run_to_end(stream_jobs.start_ingest_log_lines(raw, checkpoint, table, quarantine))
    return stream_jobs.read_ingested(spark, table)


def approx_distinct_buyers_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_seller(tables.user_log(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users_per_day(tables.user_log(spark, data_dir))


def approx_item_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_item_popularity_quantiles(tables.user_log(spark, data_dir))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_items(tables.user_log(spark, data_dir))


def pair_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pair_recency(
        tables.train_pairs(spark, data_dir), tables.test_pairs(spark, data_dir), tables.user_log(spark, data_dir)
    )


def repeat_buyer_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_importance(pair_features_train(spark, data_dir), materialize=_materialize)


def items_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return recommendations.items_bought_together(tables.user_log(spark, data_dir), k)


def recommend_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return recommendations.recommend_sellers(tables.user_log(spark, data_dir), k)


def shopper_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return segments.shopper_segments(tables.user_log(spark, data_dir), k)


def monthly_buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.monthly_buyer_retention(tables.user_log(spark, data_dir))


def seller_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.seller_returning_buyers(tables.user_log(spark, data_dir))


def saved_but_never_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.saved_but_never_bought(tables.user_log(spark, data_dir))


def repeat_buyer_lr_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_checks.lr_cross_validation(pair_features_train(spark, data_dir))


def pair_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_checks.pair_feature_drift(pair_features_train(spark, data_dir), pair_features_test(spark, data_dir))


def score_delivery_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled pairs, save the model, and score a delivery's buyers with what was saved.

    The scores are also written as CSV; model and scores lie in new folders under
    the shared checkpoint folder.
    """
    folder = session.fresh_durable_path(spark, "delivery-scores")
    models.fit_all_logistic(pair_features_train(spark, data_dir)).save(spark, os.path.join(folder, "model"))
    scores = models.score_delivery(tables.raw_lines(spark, data_dir), models.LinearClassifier.load(spark, os.path.join(folder, "model")))
    sinks.write_predictions_csv(scores, os.path.join(folder, "scores"))
    return spark.read.schema(scores.schema).csv(os.path.join(folder, "scores"), header=True)


def stream_seller_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, output = _stream_paths(spark, data_dir, "seller_conversion")
    stream_jobs.run_to_end(stream_jobs.start_seller_conversion(_log_stream(spark, data_dir), checkpoint, output))
    return stream_jobs.read_seller_conversion(spark, output)


def seller_repeat_buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.seller_repeat_buyer_profile(tables.train_pairs(spark, data_dir), tables.user_info(spark, data_dir))


def buyer_shares_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.buyer_code_shares(parse_log_lines(spark, data_dir), parse_profile_lines(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.brand_switching(tables.user_log(spark, data_dir))


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_basket_rules(tables.user_log(spark, data_dir))


def category_repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.category_repurchase_curve(tables.user_log(spark, data_dir))


def next_month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_buyers.next_month_buyers(tables.user_log(spark, data_dir))


def purchase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.purchase_cube(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
