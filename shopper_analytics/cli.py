"""Command line: run a job over a folder of tables, or write its report files.

    python -m shopper_analytics run top_items_report --data DIR [--show 20]
    python -m shopper_analytics top-items-report --data DIR --out PATH [--k 100] [--layout tab|tuple]
    python -m shopper_analytics top-sellers-young-report --data DIR --out PATH [--ages 1,2,3]
    python -m shopper_analytics buyer-shares --data DIR --out PATH [--input parquet|lines|text|inferred|positional]
    python -m shopper_analytics predict --data DIR --out PATH --model lr|svm [--model-out PATH] [--single-file]
    python -m shopper_analytics predict --data DIR --out PATH --saved-model PATH [--probabilities]
    python -m shopper_analytics ingest --data DIR --table PATH --quarantine PATH
    python -m shopper_analytics compact item_popularity --output STREAM_OUTPUT --checkpoint STREAM_CHECKPOINT

Reports and predictions also read a folder of CSV files (``--input csv``);
reports read delivered text lines too (``--input lines``).
``--master`` picks the Spark master (default: the one spark-submit provides).
"""

from __future__ import annotations

import argparse
import json
import sys

from . import jobs
from .plans import delivery, demographics, features, models, popularity
from .session import build_session, cut_lineage
from .sources import sinks, tables


def _session(args):
    spark = build_session(app_name=f"shopper-analytics {args.command}", master=args.master)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _run(args):
    spark = _session(args)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        raise SystemExit(f"unknown job {args.job!r}")
    df = job(spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


def _table(spark, args, name):
    read = tables.read_delivered_csv if args.input == "csv" else tables.read_table
    return read(spark, args.data, name)


def _items_report(args):
    spark = _session(args)
    if args.input == "lines":
        ranked = delivery.top_items_from_text(tables.raw_lines(spark, args.data), args.k)
    else:
        ranked = popularity.top_items(_table(spark, args, "user_log"), args.k)
    sinks.write_ranking_text(ranked, args.out, "item_id", args.layout)


def _sellers_report(args):
    spark = _session(args)
    ages = [int(a) for a in args.ages.split(",")]
    if args.input == "lines":
        ranked = delivery.top_sellers_young_from_delivery(tables.raw_lines(spark, args.data), args.k, ages)
    else:
        ranked = popularity.top_sellers_young(_table(spark, args, "user_log"), _table(spark, args, "user_info"), ages=ages, k=args.k)
    sinks.write_ranking_text(ranked, args.out, "seller_id", args.layout)


def _buyer_shares(args):
    spark = _session(args)
    if args.input == "parquet":
        log, info = tables.user_log(spark, args.data), tables.user_info(spark, args.data)
    elif args.input == "lines":
        lines = tables.raw_lines(spark, args.data)
        log, info = delivery.parse_log_lines(lines), delivery.parse_profile_lines(lines)
    else:
        log, info = (tables.read_delivered_ids(spark, args.data, name, args.input) for name in ("user_log", "user_info"))
    demographics.buyer_code_shares(log, info).coalesce(1).write.option("header", True).csv(args.out)  # at most ten rows


def _predict(args):
    spark = _session(args)
    log, info = _table(spark, args, "user_log"), _table(spark, args, "user_info")
    test = features.pair_features_test(_table(spark, args, "test_pairs"), log, info)
    model = models.LinearClassifier.load(spark, args.saved_model) if args.saved_model else _fit(spark, args, log, info)
    if args.probabilities and model.kind != "logistic":
        raise SystemExit("only a logistic regression gives probabilities")
    scored = (models.probabilities if args.probabilities else models.predictions)(model, test)
    sinks.write_predictions_csv(scored, args.out, single_file=args.single_file)


def _fit(spark, args, log, info):
    """Fit on the split, print the holdout's report and save the model if asked to."""
    train = features.pair_features_train(_table(spark, args, "train_pairs"), log, info)
    which = models.LOGISTIC if args.model == "lr" else models.SVM
    fitted = models.fit_on_split(train, which=[which], materialize=cut_lineage)
    model = fitted.logistic if which == models.LOGISTIC else fitted.svm
    holdout = model.transform(fitted.holdout())
    report = (models.holdout_metrics if which == models.LOGISTIC else models.error_rate)(holdout).first().asDict()
    print(json.dumps({"model": which, "holdout": report, "weights": [float(w) for w in model.weights]}))
    if args.model_out:
        model.save(spark, args.model_out)
    return model


def _ingest(args):
    from .plans import ingest

    spark = _session(args)
    result = ingest.ingest_log_delivery(tables.raw_lines(spark, args.data), args.table, args.quarantine)
    print(json.dumps(result.counts))


COMPACTABLE = {
    "item_popularity": ("ITEM_COUNTS", ["item_id"]),
    "daily_seller_engagements": ("DAILY_SELLER", ["day", "seller_id"]),
    "pair_action_counts": ("PAIR_COUNTS", ["user_id", "merchant_id"]),
    "seller_conversion": ("SELLER_CONVERSION", ["seller_id"]),
}


def _compact(args):
    from .streaming import io as stream_io
    from .streaming import jobs as stream_jobs

    spark = _session(args)
    schema_name, keys = COMPACTABLE[args.table_kind]
    upto = stream_io.compact(spark, args.output, getattr(stream_jobs, schema_name), keys, args.checkpoint)
    print(json.dumps({"compacted_through_batch": upto}))


def main(argv=None):
    parser = argparse.ArgumentParser(prog="shopper_analytics")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run any job and show or save its rows")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", default=None, help="write the rows as parquet here instead of showing them")
    run.set_defaults(fn=_run)

    for name, fn in [("top-items-report", _items_report), ("top-sellers-young-report", _sellers_report)]:
        p = sub.add_parser(name, help="write a ranking as one text file")
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--k", type=int, default=100)
        p.add_argument("--layout", choices=["tab", "tuple"], default="tab")
        p.add_argument("--ages", default="1,2,3")
        p.add_argument("--input", choices=["parquet", "csv", "lines"], default="parquet")
        p.set_defaults(fn=fn)

    p = sub.add_parser("buyer-shares", help="write the gender and age-code split of buyers as CSV")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--input", choices=["parquet", "lines", "text", "inferred", "positional"], default="parquet",
                   help="Parquet tables, delivered lines, or CSV files whose columns are read as text, with inferred types or by position")
    p.set_defaults(fn=_buyer_shares)

    p = sub.add_parser("predict", help="fit on 70%% of the labelled pairs, report the holdout, score the test pairs")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--model", choices=["lr", "svm"], default="lr")
    p.add_argument("--model-out", default=None)
    p.add_argument("--saved-model", default=None, help="score with this model instead of fitting one")
    p.add_argument("--probabilities", action="store_true", help="write the probability of label 1 instead of the class")
    p.add_argument("--input", choices=["parquet", "csv"], default="parquet")
    p.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file (written by one task) instead of one part per task",
    )
    p.set_defaults(fn=_predict)

    p = sub.add_parser("ingest", help="load delivered log lines into a durable table with a quarantine")
    p.add_argument("--data", required=True, help="folder holding raw_lines.parquet")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(fn=_ingest)

    p = sub.add_parser("compact", help="fold a stream's published change table into a base")
    p.add_argument("table_kind", choices=sorted(COMPACTABLE))
    p.add_argument("--output", required=True, help="the stream's output folder")
    p.add_argument("--checkpoint", required=True, help="the stream's checkpoint folder")
    p.set_defaults(fn=_compact)

    args = parser.parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main(sys.argv[1:])
