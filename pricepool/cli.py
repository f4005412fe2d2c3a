"""Command line: list the jobs, or run one and write its result.

    python -m pricepool list
    python -m pricepool run minute_price_table /data/landed /data/out/minute_table
    spark-submit --py-files pricepool.zip -m pricepool run ...

A job is any public function of ``pricepool.queries.*`` that takes
``(spark, data_dir)``.  The result is written as Parquet (``--format csv``
for headered CSV), replacing the output folder only with ``--mode overwrite``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricepool.queries import audit, ingest, models, prices, streams

_MODULES = (prices, ingest, audit, models, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricepool", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("out", help="output folder")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--mode", choices=["errorifexists", "overwrite", "append"], default="errorifexists")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"pricepool-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0
