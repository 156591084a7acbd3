"""Run one job from the command line.

    python -m ledgerflow account_summary /data/fees --start "2024-03-01 00:00:00" \\
        --end "2024-03-31 00:00:00" --out /reports/summary --format parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual
``spark-submit`` settings (master, executors, ``spark.checkpoint.dir``) apply
when this module is launched by ``spark-submit`` as a script.

``--format show`` prints the first rows instead of writing.  ``--labels`` gives the
report's columns the finance office's names.  Periods may also be short dates, as in
``--start 24/03/01``.  Other job parameters go as ``--param name=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow import jobs
from ledgerflow.functions.labels import labelled
from ledgerflow.sinks.tsv import export_tsv


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a ledgerflow job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding <table>.parquet for the six ledger tables")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--labels", action="store_true", help="name the columns as the finance office does")
    parser.add_argument("--format", choices=["parquet", "tsv", "show"], default="show")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    params = dict(p.split("=", 1) for p in args.param)
    for name in ("start", "end"):
        if getattr(args, name) is not None:
            params[name] = getattr(args, name)
    unknown = sorted(set(params) - set(accepted))
    if unknown:
        parser.error(f"{args.job} takes no parameter {', '.join(unknown)}")

    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    df = fn(spark, args.source, **params)
    if args.labels:
        df = labelled(df, args.job)
    if args.format == "show":
        df.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is needed to write")
    elif args.format == "tsv":
        export_tsv(df, args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
