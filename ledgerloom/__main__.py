"""Run one job from the command line and write its result.

    python -m ledgerloom <job> <tables_dir> <out_dir> [--format parquet|csv] [--mode overwrite|append]
    python -m ledgerloom report_export <tables_dir> <out_dir> --reports monthly_pnl,balance_sheet --format csv
    python -m ledgerloom statement_folder_run <folder of .xml files> <out_dir>
    python -m ledgerloom --list

``<job>`` is any function of ``ledgerloom.jobs``.  Use with ``spark-submit``
on a cluster; the session's ``spark.checkpoint.dir`` must name shared storage
for jobs that publish intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerloom import jobs
from ledgerloom.sinks.tables import write_table


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Run a ledgerloom job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    parser.add_argument("--reports", help="for report_pack and report_export: comma-separated report names")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("job, tables_dir and out_dir are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {}
    if "names" in inspect.signature(getattr(jobs, args.job)).parameters:
        options = {"names": args.reports.split(",") if args.reports else None, "fmt": args.format}
    elif args.reports:
        parser.error(f"{args.job} takes no --reports")
    spark = SparkSession.builder.appName(f"ledgerloom-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    write_table(result, args.out_dir, mode=args.mode, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
