"""Readers and writers round-trip through real files in a fresh folder."""

import os

import pytest
from pyspark.sql import functions as F

from shopper_analytics import schemas
from shopper_analytics.plans import popularity, reports
from shopper_analytics.sources import delimited, sinks

from .edge_data import LOG, frames


def write_csv(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")


HEADER = ",".join(schemas.LOG_COLUMNS)


def test_positional_scan_round_trip(spark, scratch):
    folder = os.path.join(scratch, "log")
    write_csv(folder, "user_log_format1.csv", HEADER, LOG)
    df = delimited.scan_positional(spark, folder, schemas.USER_LOG)
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted(LOG, key=str)


def test_positional_scan_reads_short_and_bad_rows_as_null(spark, scratch):
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(HEADER + "\n1,2,3\n1,x,3,4,5,0511,2\n")
    got = sorted((tuple(r) for r in delimited.scan_positional(spark, folder, schemas.USER_LOG).collect()), key=str)
    assert (1, 2, 3, None, None, None, None) in got
    assert (1, None, 3, 4, 5, "0511", 2) in got


def test_string_and_inferred_scans(spark, scratch):
    folder = os.path.join(scratch, "info")
    write_csv(folder, "user_info_format1.csv", "user_id,age_range,gender", [(1, 2, 0), (2, None, 1)])
    strings = delimited.scan_csv_strings(spark, folder)
    assert dict(strings.dtypes) == {"user_id": "string", "age_range": "string", "gender": "string"}
    inferred = delimited.scan_csv_inferred(spark, folder)
    assert dict(inferred.dtypes) == {"user_id": "int", "age_range": "int", "gender": "int"}
    assert sorted(tuple(r) for r in inferred.collect()) == [(1, 2, 0), (2, None, 1)]


def test_scan_by_file_name_picks_one_table_from_a_mixed_folder(spark, scratch):
    write_csv(scratch, "user_log_format1.csv", HEADER, LOG[:3])
    write_csv(scratch, "user_info_format1.csv", "user_id,age_range,gender", [(1, 2, 0)])
    with open(os.path.join(scratch, "README.txt"), "w") as fh:
        fh.write("prose\n")
    log = delimited.scan_by_file_name(spark, scratch, "user_log", schemas.USER_LOG)
    info = delimited.scan_by_file_name(spark, scratch, "user_info", schemas.USER_INFO)
    assert log.count() == 3
    assert [tuple(r) for r in info.collect()] == [(1, 2, 0)]


def test_parse_delimited_splits_tabs_too(spark):
    lines = spark.createDataFrame([("1\t2\t3",), ("4\tx",)], "value string")
    got = [tuple(r) for r in delimited.parse_delimited(lines, schemas.USER_INFO, sep="\t").collect()]
    assert got == [(1, 2, 3), (4, None, None)]


@pytest.mark.parametrize(
    "layout,first",
    [("tab", "1: 10, \t3"), ("tuple", "(1,10: 3)")],
)
def test_ranking_text_file_is_one_file_in_rank_order(spark, scratch, layout, first):
    log, *_ = frames(spark)
    ranked = popularity.top_items(log)
    out = os.path.join(scratch, "report")
    sinks.write_ranking_text(ranked, out, "item_id", layout)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == first
    assert len(lines) == 5
    ranks = [int(line.strip("(").split(":" if layout == "tab" else ",")[0]) for line in lines]
    assert ranks == [1, 2, 3, 4, 5]


def test_report_lines_in_both_layouts(spark):
    ranked = spark.createDataFrame([(1, 5021, 88)], "rank long, item_id long, popularity long")
    row = reports.ranking_report_lines(ranked).first()
    assert row["tab_line"] == "1: 5021, \t88"
    assert row["tuple_line"] == "(1,5021: 88)"


def test_predictions_csv_is_one_file_with_header_and_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, 100, 1.0), (2, 200, 0.0)], "user_id long, merchant_id long, prediction double")
    out = os.path.join(scratch, "pred")
    sinks.write_predictions_csv(df.repartition(3), out, single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.readline().strip() == "user_id,merchant_id,prediction"
    with pytest.raises(Exception):
        sinks.write_predictions_csv(df, out)


def test_share_text_has_four_decimals(spark):
    from shopper_analytics.functions.text import share_text

    df = spark.createDataFrame([(0.6722,), (1.0,), (0.05,)], "p double")
    assert [r[0] for r in df.select(share_text(F.col("p"))).collect()] == ["0.6722", "1.0000", "0.0500"]


def test_predictions_csv_parts_read_back_whole(spark, scratch):
    df = spark.createDataFrame([(i, i % 7, float(i % 2)) for i in range(50)], "user_id long, merchant_id long, prediction double")
    out = os.path.join(scratch, "pred")
    sinks.write_predictions_csv(df.repartition(4), out)
    back = spark.read.option("header", True).schema(df.schema).csv(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
