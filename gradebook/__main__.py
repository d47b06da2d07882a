"""Run one job from the command line and write its result.

    python -m gradebook grade_bands /data/snapshot /data/out/grade_bands
    python -m gradebook mark_edit_batch /data/snapshot /data/out/marks --format csv
    python -m gradebook --list

Every job in ``gradebook.plans`` and ``gradebook.streaming`` that takes a
session and a snapshot folder can be named. The result is written to the
output folder (which must not exist yet) as Parquet or CSV with a header.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gradebook.plans import admin, audits, bundle, changes, ingest, reports
from gradebook.session import build_session
from gradebook.sources import sinks
from gradebook.streaming import daily_volume, entry_sessions, mark_stream, replay

JOB_MODULES = (reports, admin, changes, audits, bundle, ingest, mark_stream, daily_volume, entry_sessions, replay)


def jobs() -> dict:
    """Public functions that run with a session (``spark``) and a folder (``source``) alone."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [n for n, p in params.items() if p.default is p.empty]
            if required == ["spark", "source"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gradebook", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="snapshot folder with <table>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--partitions", type=int, default=200, help="shuffle partitions")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source or not args.output:
        parser.error("give a listed job, a snapshot folder and an output folder")
    from pyspark.sql import SparkSession

    if args.master:
        spark = build_session(args.master, f"gradebook {args.job}", args.partitions)
    else:
        spark = SparkSession.builder.appName(f"gradebook {args.job}").getOrCreate()
    result = available[args.job](spark, args.source)
    if args.format == "csv":
        # CSV holds only plain values: lists are written as JSON text.
        from pyspark.sql import functions as F
        from pyspark.sql.types import ArrayType, MapType, StructType

        nested = (ArrayType, MapType, StructType)
        result = result.select(*[
            F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
            for f in result.schema.fields
        ])
        sinks.write_text(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
