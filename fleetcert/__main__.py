"""Command line: list the reports, or run one over a folder of raw tables.

    python -m fleetcert list
    python -m fleetcert run REPORT LOCATION [--param name=value ...]
                           [--show N] [--csv FOLDER] [--parquet FOLDER]

Parameters are passed to the job as keyword arguments (dates as ISO text,
whole numbers as integers, minimum versions as ``policy=6.3.2,2.5.3,3.5.3``).
Reports that look back from a date do so from today unless ``as_of`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from fleetcert import jobs


def report_names() -> list[str]:
    """Every job taking ``(spark, location)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "location"]:
            names.append(name)
    return sorted(names)


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return float(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetcert")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("location", help="folder holding <table>.parquet files")
    run.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    run.add_argument("--show", type=int, default=None, help="print the first N rows")
    run.add_argument("--csv", default=None, help="write the result as CSV with header into this folder")
    run.add_argument("--parquet", default=None, help="write the result as Parquet into this folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in report_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    if args.report not in report_names():
        parser.error(f"unknown report {args.report!r}; see 'list'")
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(text)
    if "as_of" in inspect.signature(getattr(jobs, args.report)).parameters:
        params.setdefault("as_of", dt.date.today())
    spark = SparkSession.builder.appName(f"fleetcert-{args.report}").getOrCreate()
    df = getattr(jobs, args.report)(spark, args.location, **params)
    if args.csv:
        df.write.mode("overwrite").option("header", True).csv(args.csv)
    if args.parquet:
        df.write.mode("overwrite").parquet(args.parquet)
    if args.show is not None or not (args.csv or args.parquet):
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
