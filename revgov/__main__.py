"""Command line: run the build, the checks, a refresh, a stream or any named query.

Run with ``spark-submit -m``-style launchers or ``python -m revgov``; the
Spark session comes from the launcher's configuration.

    python -m revgov build   --input DIR --output DIR [--database NAME]
    python -m revgov check   --input DIR              (exit status 1 on failure)
    python -m revgov refresh-returns      --input DIR --store DIR --cutoff 2026-01-31T00:00:00
    python -m revgov refresh-chargebacks  --input DIR --store DIR --cutoff 2026-01-31T00:00:00
    python -m revgov stream-chargebacks   --input DIR --output DIR --checkpoint DIR
    python -m revgov stream-returns       --input DIR --output DIR --checkpoint DIR
    python -m revgov stream-stock         --input DIR --output DIR --checkpoint DIR
    python -m revgov dashboard SCENARIO --store DIR [--brand NAME]... --output DIR
    python -m revgov metrics METRIC... --store DIR [--by DIMENSION]... [--grain month] [--where SQL] --output DIR
    python -m revgov query NAME --input DIR --output DIR   (writes the result as Parquet)
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from revgov import streaming
from revgov.operators import checks
from revgov.functions import GRAINS
from revgov.operators.metrics import DIMENSIONS, METRICS, query_metrics
from revgov.plans import build, jobs, refresh
from revgov.plans.dashboard import PAGES, Marts


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revgov", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("build", help="fully rebuild and store every layer")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--database")
    p = sub.add_parser("check", help="run the twelve data checks; exit 1 if any fails")
    p.add_argument("--input", required=True)
    for name in ("refresh-returns", "refresh-chargebacks"):
        p = sub.add_parser(name, help="incremental refresh up to a load-time cut-off")
        p.add_argument("--input", required=True)
        p.add_argument("--store", required=True)
        p.add_argument("--cutoff", required=True, type=dt.datetime.fromisoformat)
    for name in ("stream-chargebacks", "stream-returns", "stream-stock"):
        p = sub.add_parser(name, help="process newly landed files into running totals or stock balances")
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("dashboard", help="one scenario's panels from the published tables")
    p.add_argument("scenario", choices=PAGES)
    p.add_argument("--store", required=True, help="the folder that build wrote")
    p.add_argument("--brand", action="append", help="a brand name; all brands without it")
    p.add_argument("--output", required=True)
    p = sub.add_parser("metrics", help="named metrics from the published fact")
    p.add_argument("metric", nargs="+", choices=METRICS)
    p.add_argument("--store", required=True, help="the folder that build wrote")
    p.add_argument("--by", action="append", default=[], choices=DIMENSIONS)
    p.add_argument("--grain", choices=GRAINS)
    p.add_argument("--where", help="an SQL condition on the fact's columns")
    p.add_argument("--output", required=True)
    p = sub.add_parser("query", help="run one named query and store its result")
    p.add_argument("name")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"revgov-{args.command}").getOrCreate()
    if args.command == "build":
        build.publish_marts(spark, args.input, args.output, database=args.database).show(truncate=False)
    elif args.command == "check":
        suite = jobs.check_suite(spark, args.input)
        suite.show(truncate=False)
        try:
            checks.assert_suite_passed(suite)
        except checks.CheckSuiteFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    elif args.command == "refresh-returns":
        refresh.refresh_fact_late_returns(spark, args.input, args.store, args.cutoff)
    elif args.command == "refresh-chargebacks":
        refresh.refresh_chargeback_timing_late_receipts(spark, args.input, args.store, args.cutoff)
    elif args.command == "stream-chargebacks":
        streaming.stream_chargebacks_by_receipt_month(spark, args.input, args.output, args.checkpoint)
    elif args.command == "stream-returns":
        streaming.stream_returns_by_return_month(spark, args.input, args.output, args.checkpoint)
    elif args.command == "stream-stock":
        streaming.stream_stock_balances(spark, args.input, args.output, args.checkpoint)
    elif args.command == "dashboard":
        page = Marts(spark, args.store).page(args.scenario, args.brand)
        for panel, rows in page._asdict().items():
            rows.write.mode("overwrite").parquet(f"{args.output}/{panel}")
    elif args.command == "metrics":
        rows = Marts(spark, args.store).metrics(args.metric, args.by, args.grain, args.where)
        rows.write.mode("overwrite").parquet(args.output)
    elif args.command == "query":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_") or not callable(job):
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 2
        job(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
