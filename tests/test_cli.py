"""The command line writes reports, predictions and loads deliveries."""

import json
import os

from shopper_analytics import cli, jobs
from shopper_analytics.sources import sinks, tables

from .conftest import commit


def read_part(folder, suffix=""):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-") and p.endswith(suffix))
    with open(os.path.join(folder, parts[0])) as fh:
        return fh.read().splitlines()


def test_top_items_report_file(spark, data_root, scratch):
    out = os.path.join(scratch, "report")
    cli.main(["top-items-report", "--data", f"{data_root}/sf0.001", "--out", out, "--k", "5", "--layout", "tuple"])
    lines = read_part(out)
    assert len(lines) == 5
    assert lines[0].startswith("(1,") and lines[-1].startswith("(5,")


def test_predict_writes_csv_and_reports_the_holdout(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "pred")
    model_out = os.path.join(scratch, "model")
    cli.main(["predict", "--data", f"{data_root}/sf0.001", "--out", out, "--model", "lr", "--model-out", model_out, "--single-file"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["model"] == "logistic_regression"
    assert set(report["holdout"]) >= {"holdout_rows", "error_rate", "area_under_roc", "area_under_pr"}
    lines = read_part(out, ".csv")
    assert lines[0] == "user_id,merchant_id,prediction"
    again = os.path.join(scratch, "again")
    cli.main(["predict", "--data", f"{data_root}/sf0.001", "--out", again, "--saved-model", model_out, "--single-file"])
    assert sorted(read_part(again, ".csv")) == sorted(lines)
    probabilities = os.path.join(scratch, "probabilities")
    cli.main(["predict", "--data", f"{data_root}/sf0.001", "--out", probabilities, "--saved-model", model_out, "--probabilities", "--single-file"])
    found = read_part(probabilities, ".csv")
    assert found[0] == "user_id,merchant_id,prob" and len(found) == len(lines)
    assert all(0 <= float(line.split(",")[2]) <= 1 for line in found[1:])


def test_reports_and_predictions_from_csv_files_equal_those_from_parquet(spark, data_root, scratch):
    data, folder = f"{data_root}/sf0.001", os.path.join(scratch, "delivered")
    for name, delivered in [("user_log", "user_log_format1"), ("user_info", "user_info_format1"), ("train_pairs", "train_format1"), ("test_pairs", "test_format1")]:
        tables.read_table(spark, data, name).repartition(2).write.option("header", True).csv(os.path.join(folder, delivered))
    for number, command in enumerate([["top-items-report"], ["top-sellers-young-report"], ["predict", "--single-file"]]):
        plain, csv = os.path.join(scratch, f"plain-{number}"), os.path.join(scratch, f"csv-{number}")
        cli.main([*command, "--data", data, "--out", plain])
        cli.main([*command, "--data", folder, "--input", "csv", "--out", csv])
        assert sorted(read_part(plain)) == sorted(read_part(csv))


def test_buyer_shares_are_the_same_however_csv_files_are_read(spark, data_root, scratch):
    data, folder = f"{data_root}/sf0.001", os.path.join(scratch, "delivered")
    for name, delivered in [("user_log", "user_log_format1"), ("user_info", "user_info_format1")]:
        tables.read_table(spark, data, name).repartition(2).write.option("header", True).csv(os.path.join(folder, delivered))
    found = {}
    for kind in ("parquet", "text", "inferred", "positional"):
        out = os.path.join(scratch, kind)
        cli.main(["buyer-shares", "--data", data if kind == "parquet" else folder, "--input", kind, "--out", out])
        found[kind] = sorted(read_part(out, ".csv"))
    assert "attribute,code,buyers,proportion" in found["parquet"] and len(found["parquet"]) > 8
    assert found["text"] == found["inferred"] == found["positional"] == found["parquet"]


def test_reports_from_delivered_lines(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    for command, job, key in [("top-items-report", jobs.top_items_from_text, "item_id"), ("top-sellers-young-report", jobs.top_sellers_young_from_delivery, "seller_id")]:
        out = os.path.join(scratch, command)
        cli.main([command, "--data", data, "--input", "lines", "--out", out])
        expected = sinks.ranking_lines(job(spark, data), key).orderBy("rank").collect()
        assert read_part(out) == [row["line"] for row in expected]


def test_ingest_reports_counts(spark, data_root, scratch, capsys):
    args = ["ingest", "--data", f"{data_root}/sf0.001", "--table", os.path.join(scratch, "t"), "--quarantine", os.path.join(scratch, "q")]
    cli.main(args)
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    cli.main(args)
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["loaded"] > 0 and first["already_loaded"] == 0
    assert second["loaded"] == 0 and second["already_loaded"] == first["loaded"]


def test_compact_a_stream_change_table(spark, scratch, capsys):
    from shopper_analytics.streaming import io as stream_io
    from shopper_analytics.streaming import jobs as stream_jobs

    out = os.path.join(scratch, "stream-output")
    stream_io.write_batch(spark.createDataFrame([(1, 2), (3, 4)], stream_jobs.ITEM_COUNTS), out, 0, ["item_id"])
    stream_io.write_batch(spark.createDataFrame([(1, 5)], stream_jobs.ITEM_COUNTS), out, 1, ["item_id"])
    checkpoint = commit(scratch, 0, 1)
    cli.main(["compact", "item_popularity", "--output", out, "--checkpoint", checkpoint])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"compacted_through_batch": 1}
    got = sorted(tuple(r) for r in stream_jobs.read_item_popularity(spark, out).collect())
    assert got == [(1, 5), (3, 4)]
