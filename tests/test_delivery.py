"""Parsing, validation and idempotent loading of delivered CSV lines.

The lines below are made up for the test, including deliberately broken ones.
"""

import os

from shopper_analytics import schemas
from shopper_analytics.plans import delivery, ingest

LOG_FILE = "user_log_format1/part-0.csv"
INFO_FILE = "user_info_format1/part-0.csv"

LINES = [
    (LOG_FILE, 1, "﻿user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"),
    (LOG_FILE, 2, "1,10,1,100,5,0511,2"),
    (LOG_FILE, 3, " 2, 11 ,1,100,,1111,0 \r"),
    (LOG_FILE, 4, ""),
    (LOG_FILE, 5, "3,12,1,200"),
    (LOG_FILE, 6, "4,13,1,200,7,1111,2,x"),
    (LOG_FILE, 7, "NULL,13,1,200,7,1111,2"),
    (LOG_FILE, 8, "5,１３,1,200,7,1111,2"),
    (LOG_FILE, 9, "6,13,1e3,200,7,1111,3.0"),
    (LOG_FILE, 10, "7,13,-5,200,7,1111,1"),
    (LOG_FILE, 11, "8,13,1,200,7,0230,1"),
    (LOG_FILE, 12, "9,13,1,200,7,0229,4"),
    (LOG_FILE, 13, "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"),
    (LOG_FILE, 14, "10\t13\t1\t200\t7\t1111\t2"),
    (LOG_FILE, 15, ",13,1,200,7,1111,2"),
    (LOG_FILE, 16, "11,14,1,300,7,,"),
    (LOG_FILE, 17, "12,14,1,300,7,1111,2"),
    (LOG_FILE, 18, "12,14,1,300,7,1111,2"),
    (INFO_FILE, 1, "user_id,age_range,gender"),
    (INFO_FILE, 2, "1,1,0"),
    (INFO_FILE, 3, "2,,"),
    (INFO_FILE, 4, "abc,2,1"),
    (INFO_FILE, 5, "12,3"),
    (INFO_FILE, 6, "12,3,1"),
    ("README-0.txt", 1, "Prose about the delivery, user_id not a header here."),
]


def raw(spark):
    return spark.createDataFrame(LINES, schemas.RAW_LINES)


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_parse_reads_fields_by_position_and_nulls_malformed_ones(spark):
    parsed = by_line(delivery.parse_log_lines(raw(spark)))
    assert sorted(parsed) == [2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 14, 15, 16, 17, 18]
    assert tuple(parsed[2])[2:] == (1, 10, 1, 100, 5, "0511", 2)
    assert tuple(parsed[3])[2:] == (2, 11, 1, 100, None, "1111", 0)
    assert tuple(parsed[5])[2:] == (3, 12, 1, 200, None, None, None)
    assert tuple(parsed[6])[2:] == (4, 13, 1, 200, 7, "1111", 2)
    assert parsed[7]["user_id"] is None
    assert parsed[8]["item_id"] is None
    assert parsed[9]["cat_id"] is None and parsed[9]["action_type"] is None
    assert parsed[10]["cat_id"] == -5
    assert parsed[14]["user_id"] is None and parsed[14]["item_id"] is None
    assert parsed[16]["time_stamp"] is None and parsed[16]["action_type"] is None


def test_quarantine_names_the_first_broken_rule(spark):
    reasons = {r["line_no"]: r["reason"] for r in delivery.quarantine_log_lines(raw(spark)).collect()}
    assert reasons == {
        5: "field_count",
        6: "field_count",
        7: "bad_number",
        8: "bad_number",
        9: "bad_number",
        10: "bad_number",
        11: "bad_day",
        12: "bad_number",
        14: "field_count",
        15: "missing_key",
    }
    quarantined = delivery.quarantine_log_lines(raw(spark)).where("line_no = 3").count()
    assert quarantined == 0


def test_profile_lines_skip_headers_and_unreadable_users(spark):
    got = {r["line_no"]: tuple(r)[2:] for r in delivery.parse_profile_lines(raw(spark)).collect()}
    assert got == {2: (1, 1, 0), 3: (2, None, None), 5: (12, 3, None), 6: (12, 3, 1)}


def test_infer_schema_per_source(spark):
    got = {(r["source"], r["position"]): (r["column_name"], r["inferred_type"]) for r in delivery.infer_delivery_schema(raw(spark)).collect()}
    assert got[("user_log", 1)] == ("user_id", "string")
    assert got[("user_log", 6)] == ("time_stamp", "int")
    assert got[("user_info", 2)] == ("age_range", "int")
    assert got[("user_info", 1)] == ("user_id", "string")
    assert len([k for k in got if k[0] == "user_log"]) == 7


def test_infer_schema_widens_int_to_bigint_and_double(spark):
    lines = [
        ("x/user_log.csv", 1, "user_id,a,b,c,d"),
        ("x/user_log.csv", 2, "1,3000000000,1.5,,x"),
        ("x/user_log.csv", 3, "-2,1,2e3,,7"),
    ]
    got = delivery.infer_delivery_schema(spark.createDataFrame(lines, schemas.RAW_LINES))
    types = [r["inferred_type"] for r in got.orderBy("position").collect()]
    assert types == ["int", "bigint", "double", "string", "string"]


def test_ingest_is_idempotent_across_reruns(spark, scratch):
    table = os.path.join(scratch, "actions")
    quarantine = os.path.join(scratch, "quarantine")
    first = ingest.ingest_log_delivery(raw(spark), table, quarantine)
    assert first.counts == {"loaded": 5, "already_loaded": 0, "quarantined": 10, "already_quarantined": 0, "skipped": 3}
    rows_first = sorted(tuple(r) for r in first.loaded.collect())
    second = ingest.ingest_log_delivery(raw(spark), table, quarantine)
    rows_second = sorted(tuple(r) for r in second.loaded.collect())
    assert second.counts == {"loaded": 0, "already_loaded": 5, "quarantined": 0, "already_quarantined": 10, "skipped": 3}
    assert rows_first == rows_second
    assert len(rows_second) == 5
    # the two equal lines 17 and 18 stay two rows
    assert [r[1] for r in rows_second if r[2] == 12] == [17, 18]
    assert ingest.read_quarantine(spark, quarantine).count() == 10


def test_ranking_from_delivery_uses_both_file_kinds(spark):
    ranked = [tuple(r) for r in delivery.top_sellers_young_from_delivery(raw(spark)).orderBy("rank").collect()]
    # young profiles: user 1 (code 1) and user 12 (code 3, two rows)
    assert ranked == [(1, 300, 4), (2, 100, 1)]


def test_ingest_after_a_partial_earlier_load_adds_only_missing_lines(spark, scratch):
    table = os.path.join(scratch, "actions")
    quarantine = os.path.join(scratch, "quarantine")
    good = delivery.good_log_rows(raw(spark))
    # made-up earlier run that stopped after storing two of the five good lines
    good.orderBy("line_no").limit(2).write.partitionBy("file_name").parquet(table)
    result = ingest.ingest_log_delivery(raw(spark), table, quarantine)
    lines = sorted(r["line_no"] for r in result.loaded.collect())
    assert lines == [2, 3, 16, 17, 18]


def test_a_second_delivery_adds_one_file_per_delivered_file(spark, scratch):
    table, quarantine = os.path.join(scratch, "actions"), os.path.join(scratch, "quarantine")
    ingest.ingest_log_delivery(raw(spark), table, quarantine)
    rows = [(f"user_log/{n}.csv", line, f"{line},10,1,100,5,0511,2") for n in range(3) for line in range(1, 200)]
    before = len(spark.read.parquet(table).inputFiles())
    ingest.ingest_log_delivery(spark.createDataFrame(rows, schemas.RAW_LINES).repartition(8), table, quarantine)
    assert len(spark.read.parquet(table).inputFiles()) == before + 3


def test_a_byte_order_mark_is_dropped_from_header_lines_only(spark):
    rows = [("user_info.csv", 1, "\ufeffuser_id,age_range"), ("user_info.csv", 2, "\ufeff1,2"), ("user_info.csv", 3, "2,3")]
    found = delivery.infer_delivery_schema(spark.createDataFrame(rows, schemas.RAW_LINES)).orderBy("position").collect()
    assert [(r["column_name"], r["inferred_type"]) for r in found] == [("user_id", "string"), ("age_range", "int")]
