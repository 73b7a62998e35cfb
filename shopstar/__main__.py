"""Command line for scheduled runs: ``python -m shopstar <command> <data_dir> [--root ROOT]``.

Commands:
  load     apply new deliveries and print the load log
  load-csv apply one delivery of sales_raw.csv, churn_raw.csv and ab_test_raw.csv in data_dir; needs --root
  refresh  apply new deliveries, check the star, rebuild dashboard datasets; exit status 1 on any FAIL
  <job>    run any job of shopstar.jobs over the loaded star and print its rows
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopstar")
    parser.add_argument("command")
    parser.add_argument("data_dir")
    parser.add_argument("--root", help="warehouse folder (default: one under spark.checkpoint.dir)")
    parser.add_argument("--by-name", action="store_true", help="load-csv: take columns by their header")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    if args.command == "load-csv" and not args.root:
        parser.error("load-csv needs --root")

    from shopstar import jobs
    from shopstar.plans.load import load_csv_delivery, load_deliveries, load_log
    from shopstar.plans.refresh import QualityCheckFailed, refresh

    spark = SparkSession.builder.appName(f"shopstar {args.command}").getOrCreate()
    root = args.root or jobs.warehouse_root(spark, args.data_dir)
    if args.command == "load-csv":
        load_log(load_csv_delivery(spark, args.data_dir, args.root, by_name=args.by_name)).show(args.rows, truncate=False)
        return 0
    if args.command == "load":
        load_log(load_deliveries(spark, jobs.feeds(spark, args.data_dir), root)).show(args.rows, truncate=False)
        return 0
    if args.command == "refresh":
        try:
            refresh(spark, jobs.feeds(spark, args.data_dir), root).show(args.rows, truncate=False)
        except QualityCheckFailed as failed:
            failed.report.show(args.rows, truncate=False)
            print(str(failed), file=sys.stderr)
            return 1
        return 0
    job = getattr(jobs, args.command, None)
    if job is None or not callable(job):
        parser.error(f"unknown command {args.command}")
    job(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
