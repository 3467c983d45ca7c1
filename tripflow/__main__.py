"""Command line: run a job on a data folder, or load files into tables.

    python -m tripflow run monthly_zone_revenue /data/taxi --out /data/marts/revenue
    python -m tripflow run trips_on_day /data/taxi --param day=2020-01-15 --show 5
    python -m tripflow load --table-names yellow_taxi_trips,zones \\
        --sources /data/yellow.parquet,/data/zones.csv [--jdbc-url jdbc:postgresql://...]
    python -m tripflow list

Use it as the application of ``spark-submit`` (with the package in
``--py-files``) so that the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripflow.plans import analytics, build, checks, core, ingest, marts, rides, staging
from tripflow.session import build_session, use_utc
from tripflow.streaming import arrival, jobs

MODULES = (staging, core, marts, analytics, checks, ingest, rides, build, jobs, arrival)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _typed(value: str):
    for cast in (int, float):
        try:
            return cast(value)
        except ValueError:
            pass
    return value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job and write or show its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    load = sub.add_parser("load", help="load source files into tables, replacing them")
    load.add_argument("--table-names", required=True)
    load.add_argument("--sources", required=True)
    load.add_argument("--jdbc-url")
    load.add_argument("--jdbc-user")
    load.add_argument("--jdbc-password")
    load.add_argument("--chunk-rows", type=int, default=ingest.CHUNK_ROWS)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return 0

    spark = use_utc(build_session(master=None))
    if args.command == "load":
        target = ingest.CatalogTarget()
        if args.jdbc_url:
            props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
            target = ingest.JdbcTarget(args.jdbc_url, props)
        ingest.load_tables(
            spark, args.table_names.split(","), args.sources.split(","), target, args.chunk_rows
        )
        return 0

    job = available_jobs().get(args.job)
    if job is None:
        print(f"unknown job {args.job!r}; see 'python -m tripflow list'", file=sys.stderr)
        return 2
    params = dict(p.split("=", 1) for p in args.param)
    result = job(spark, args.data_dir, **{k: _typed(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
