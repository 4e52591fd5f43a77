"""Physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

from shopper_analytics import jobs


def _explain(df, mode):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan(df):
    return _explain(df, "simple")


def formatted(df):
    return _explain(df, "formatted")


def test_top_items_is_a_partial_top_k_with_pushed_filter(spark, data_root):
    df = jobs.top_items_report(spark, f"{data_root}/sf0.001")
    text = formatted(df)
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(action_type), Not(EqualTo(action_type,0)), IsNotNull(item_id)]" in text
    assert "ReadSchema: struct<item_id:bigint,action_type:int>" in text


def test_no_python_in_the_row_path_of_the_sql_jobs(spark, data_root):
    path = f"{data_root}/sf0.001"
    for job in [
        jobs.top_items_report,
        jobs.top_sellers_young_report,
        jobs.buyer_gender_share,
        jobs.pair_features_train,
        jobs.parse_log_lines,
        jobs.quarantine_log_lines,
        jobs.user_activity_summary,
        jobs.infer_delivery_schema,
    ]:
        text = plan(job(spark, path))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_pair_counts_read_the_log_once_and_aggregate_partially(spark, data_root):
    df = jobs.pair_action_counts(spark, f"{data_root}/sf0.001")
    assert plan(df).count("FileScan parquet") == 1
    assert "partial_count" in formatted(df)


def test_per_seller_top_items_limit_each_group_before_the_shuffle(spark, data_root):
    text = formatted(jobs.top_items_per_seller(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_young_seller_ranking_joins_aggregated_rows_not_raw_actions(spark, data_root):
    text = formatted(jobs.top_sellers_young_report(spark, f"{data_root}/sf0.001"))
    join_at = text.index("Join")
    assert "HashAggregate" in text[text.index("Scan parquet"):] and join_at > 0
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def dealt(df):
    """How many groupings get rows that were dealt to a fixed number of tasks; how many sort their input."""
    text = plan(df)
    return text.count("REPARTITION_BY_NUM"), text.count("SortAggregate")


def test_shopper_summaries_group_rows_that_were_dealt_out(spark, data_root):
    assert dealt(jobs.user_activity_summary(spark, f"{data_root}/sf0.001")) == (3, 0)


def test_pair_spans_are_grouped_where_their_rows_were_dealt(spark, data_root):
    df = jobs.pair_activity_span(spark, f"{data_root}/sf0.001")
    assert dealt(df) == (1, 0) and plan(df).count("Exchange") == 1


def test_bought_pairs_are_dealt_out_before_they_are_counted(spark, data_root):
    assert dealt(jobs.items_bought_together(spark, f"{data_root}/sf0.001")) == (3, 0)
