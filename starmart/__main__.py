"""Command line: ``python -m starmart JOB DATA [--database NAME] [--format NAME] [--show N]`` or ``--list``."""

from __future__ import annotations

import argparse
import inspect

from starmart import jobs
from starmart.session import build_session
from starmart.sources.catalog import ensure_database, new_database


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one starmart job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data", nargs="?", help="folder holding <table>.parquet for each table, or catalog:DATABASE")
    parser.add_argument("--database", help="where jobs store tables; without it they are dropped after the run")
    parser.add_argument("--format", help="format of stored tables, such as parquet or delta")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data:
        parser.error("a data folder is required")
    spark = build_session()
    if args.format:
        spark.conf.set("spark.sql.sources.default", args.format)
    job = getattr(jobs, args.job)
    if "database" not in inspect.signature(job).parameters:
        job(spark, args.data).show(args.show, truncate=False)
        return
    database = ensure_database(spark, args.database) if args.database else new_database(spark)
    job(spark, args.data, database=database).show(args.show, truncate=False)
    if not args.database:
        spark.sql(f"DROP DATABASE `{database}` CASCADE")


if __name__ == "__main__":
    main()
