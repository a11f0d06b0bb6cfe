"""Run one job over a folder of tables and write its result.

    python -m regdesk list
    spark-submit --py-files regdesk.zip regdesk/__main__.py run agent_scorecards \
        --tables /data/registrar --out /reports/scorecards

The result replaces the parquet table at ``--out`` (or CSV with ``--csv``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from regdesk.jobs import catalogue
from regdesk.session import apply_recommended_conf


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="regdesk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the tables as parquet datasets")
    run.add_argument("--out", required=True, help="where the result table goes")
    run.add_argument("--csv", action="store_true", help="write CSV with a header instead of parquet")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = apply_recommended_conf(SparkSession.builder.appName(f"regdesk {args.job}").getOrCreate())
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.csv:
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
