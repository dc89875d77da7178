"""Run a ready-made job from the command line.

    python -m admill list
    python -m admill run <job> <tables_dir> [--output <folder>] [--show <n>]

``<job>`` is a function of ``admill.jobs`` such as ``feed.unsent_commissions``;
``<tables_dir>`` holds one ``<table>.parquet`` per input table. With
``--output`` the result is written as Parquet, otherwise the first rows are
shown. The session comes from the environment (``spark-submit`` settings or
a local session); ``spark.checkpoint.dir`` should name shared storage.
"""
from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import admill.jobs as jobs


def available() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"admill.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="admill", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the ready-made jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = available()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = SparkSession.builder.appName(f"admill {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
