"""Command line: run any job over a folder of tables.

    python -m fleetday list
    python -m fleetday run daily_occupancy_report /data/reservations --show 20
    python -m fleetday run occupancy_after_merge /data/reservations --output /out/occupancy
    python -m fleetday run stream_bounded_run /data/reservations --param run_seconds=600

``--param name=value`` passes keyword arguments to the job (numbers are
converted).  Results are shown, written as Parquet, or both.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def catalog() -> dict:
    from fleetday.plans import inspect as views
    from fleetday.plans import bookings, changes, curated, fleet, landings, merge, messages, models, occupancy, publish, quality, stage
    from fleetday.streaming import jobs as streams

    found = {}
    for module in (stage, occupancy, messages, merge, quality, views, publish, models, changes, landings, bookings,
                   curated, fleet, streams):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__wrapped__", None) is not None and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetday", description="Reservation analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--param", action="append", default=[], help="job keyword argument, name=value")
    args = parser.parse_args(argv)

    jobs = catalog()
    if args.command == "list":
        for name in sorted(jobs):
            doc = inspect.getdoc(jobs[name]) or ""
            print(f"{name:32s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"fleetday-{args.job}").getOrCreate()
    try:
        result = jobs[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
        if args.show:
            result.show(args.show, truncate=False)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
    finally:
        spark.stop()
    return 0
