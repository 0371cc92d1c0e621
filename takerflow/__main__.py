"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m takerflow taker_volume_bars /data/landed /data/out/bars
    spark-submit --py-files takerflow.zip -m takerflow ...   (or any driver script calling main)

Any public job of ``takerflow.plans`` that takes (session, tables folder) can be named.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from takerflow.plans import feed, ingest, polls, serving, store, trades
from takerflow.session import ensure_checkpoint_dir

PLAN_MODULES = (feed, trades, polls, store, serving, ingest)


def jobs() -> dict:
    """Job name to function, for every plan function taking (spark, tables_dir, ...)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="takerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("out_dir", help="where the result is written as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--store", help="folder of the lasting bar store that ingest jobs load into")
    parser.add_argument("--stamp", help="load stamp, as ISO text with an offset; with --store, the current time by default")
    args = parser.parse_args(argv)
    job = available[args.job]
    takes = inspect.signature(job).parameters.keys()
    options = {"work_dir": args.store, "stamp": args.stamp}
    if args.store and "stamp" in takes and not args.stamp:  # each run is newer than the one before
        options["stamp"] = dt.datetime.now(dt.timezone.utc).isoformat()
    options = {name: value for name, value in options.items() if value is not None}
    if unknown := options.keys() - takes:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"takerflow-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    job(spark, args.tables_dir, **options).write.mode(args.mode).parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
