"""Command line for the maintenance jobs.

    python -m tidemark refresh  --tables DIR --root DIR [--start yyyy-MM-dd]
    python -m tidemark rerun    --tables DIR --store DIR --day yyyy-MM-dd
    python -m tidemark catch-up --tables DIR --store DIR
    python -m tidemark compact  --tables DIR --store DIR [--keep-days N]

Each command runs one job in a Spark session configured from the
environment (``spark-submit`` options or ``spark-defaults.conf``) and prints a
one-line summary.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tidemark.plans import refresh
from tidemark.sources.responses import DEFAULT_START


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="ingest landed responses, rebuild silver and gold")
    p.add_argument("--tables", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--start", default=DEFAULT_START)
    p = sub.add_parser("rerun", help="re-ingest one run day into the bronze store")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--day", required=True)
    p.add_argument("--start", default=DEFAULT_START)
    p = sub.add_parser("catch-up", help="ingest snapshots whose responses landed but never reached bronze")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--start", default=DEFAULT_START)
    p = sub.add_parser("compact", help="rewrite bronze without repeats and long-superseded snapshots")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--keep-days", type=int, default=30)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "refresh":
        n = refresh.refresh_all(spark, args.tables, args.start, root=args.root).count()
        print(f"gold rows: {n}")
    elif args.command == "rerun":
        n = refresh.rerun_run_day(spark, args.tables, args.day, args.start, store=args.store).count()
        print(f"bronze rows after rerun: {n}")
    elif args.command == "catch-up":
        caught = refresh.catch_up_missing_days(spark, args.tables, args.start, store=args.store).collect()
        print(f"snapshots caught up: {len(caught)}")
    else:
        n = refresh.bronze_compaction(spark, args.tables, args.keep_days, store=args.store).count()
        print(f"bronze rows after compaction: {n}")


if __name__ == "__main__":
    main()
