"""Command line for the warehouse jobs: ``python -m market_mart`` (or this file given to ``spark-submit``).

Examples::

    python -m market_mart daily-load --landed /data/landed --warehouse /data/wh
    python -m market_mart resume --landed /data/landed --warehouse /data/wh
    python -m market_mart report monthly_volatility_summary --landed /data/landed --out /data/reports/mvs
    python -m market_mart report anomaly_calendar --warehouse /data/wh --out /data/reports/calendar

The session comes from the environment (``spark-submit`` settings or a local
default); ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from market_mart.plans import analysis_queries, ingest_jobs, jobs, model_jobs, report_queries, star_queries
from market_mart.plans.onboarding import onboard_unlisted_assets
from market_mart.plans.stored_reports import REPORTS, stored_report

REPORT_MODULES = (star_queries, report_queries, analysis_queries, ingest_jobs, model_jobs)


def report_function(name: str):
    """The query function called ``name`` in one of the query modules."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="market_mart", description="Market data warehouse jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for command, help_text in (
        ("daily-load", "load every landed run of price responses, in run order"),
        ("resume", "rerun landed runs that have no successful audit row"),
        ("backfill", "rebuild and load the whole warehouse from all landed runs"),
        ("retrain", "train the next-day sentiment model on the warehouse and store its predictions"),
        ("onboard", "take landed assets that the configured list lacks into the warehouse"),
    ):
        p = sub.add_parser(command, help=help_text)
        p.add_argument("--landed", required=True, help="folder holding the landed tables")
        p.add_argument("--warehouse", required=True, help="warehouse folder")
        if command not in ("retrain", "onboard"):
            p.add_argument("--model", default=None, help="saved next-day sentiment model to score with, by default the one trained last")
    p = sub.add_parser("report", help="run one query and write its rows as Parquet")
    p.add_argument("name", help="query name, for example monthly_volatility_summary")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", help="folder holding the landed tables")
    source.add_argument("--warehouse", help="loaded warehouse whose stored tables answer the report")
    p.add_argument("--out", required=True, help="output folder (replaced)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"market_mart {args.command}").getOrCreate()
    if args.command == "daily-load":
        result = jobs.run_daily_load(spark, args.landed, args.warehouse, args.model)
    elif args.command == "resume":
        result = jobs.resume_unfinished_runs(spark, args.landed, args.warehouse, args.model)
    elif args.command == "backfill":
        result = jobs.backfill_full_history(spark, args.landed, args.warehouse, args.model)
    elif args.command == "retrain":
        result = jobs.retrain_and_forecast(spark, args.landed, args.warehouse)
    elif args.command == "onboard":
        result = onboard_unlisted_assets(spark, args.landed, args.warehouse)
    elif args.warehouse:
        if args.name not in REPORTS:
            raise SystemExit(f"not a report over stored tables: {args.name}; there are {', '.join(REPORTS)}")
        stored_report(spark, args.warehouse, args.name).write.mode("overwrite").parquet(args.out)
        return 0
    else:
        report_function(args.name)(spark, args.landed).write.mode("overwrite").parquet(args.out)
        return 0
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
