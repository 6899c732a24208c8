"""Command line: list the jobs, run one over a folder of tables, load purchase files into named tables, or start a stream.

    python -m basketry list
    spark-submit --py-files basketry.zip basketry/cli.py run customer_spend s3a://bucket/tables \\
        --output s3a://bucket/reports/customer_spend
    python -m basketry load s3a://bucket/landing --raw --folder s3a://bucket/warehouse/purchases
    python -m basketry load s3a://bucket/tables/purchase_files.parquet --database jdbc:postgresql://host/shop \\
        --purchases user_purchases --valid-purchases valid_purchases --quarantine s3a://bucket/rejected
    python -m basketry stream customer_spend s3a://bucket/lines s3a://bucket/spend s3a://bucket/progress --catch-up

Every ``run_<name>(spark, tables_dir)`` function of the job modules is a job
named ``<name>``.  The result is written as Parquet (``--output``) or a few
rows are printed (``--show``).  Loads go to versioned Parquet folders
(``--folder``), to catalog tables over such folders (``--folder`` with names), or
to a relational database (``--database`` with names).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import (
    approx,
    baskets,
    cleaning,
    customers,
    identity,
    keys,
    metric,
    purchases,
    recommendations,
    returns,
    reviews,
    sentiment,
)
from basketry.plans import backfill, behaviour, ingest, load, monthly, named_tables, transfer
from basketry.schemas import purchase_column_list
from basketry.sources import csv_files, landing
from basketry.streaming import jobs as streaming

JOB_MODULES = [
    purchases, returns, baskets, recommendations, customers, reviews, metric, cleaning, keys, approx, identity, sentiment,
    ingest, load, monthly, transfer, behaviour, backfill,
]

#: Streams over one folder of landing files: name -> job taking (source, output, checkpoint, trigger).
STREAMS = {
    "customer_spend": streaming.stream_customer_spend,
    "daily_spend": streaming.stream_daily_spend,
    "dedup_purchase_lines": streaming.stream_dedup_purchase_lines,
    "ingest_purchase_files": lambda s, output, checkpoint, t: streaming.stream_ingest_purchase_files(s, output, checkpoint, trigger=t),
}


def describe(module_fn: Callable) -> str:
    """First docstring line of a runner, or of the transformation it runs."""
    doc = module_fn.__doc__
    if not doc:
        module = sys.modules[module_fn.__module__]
        inner = getattr(module, module_fn.__name__[len("run_"):], None)
        doc = getattr(inner, "__doc__", None) or ""
    lines = doc.strip().splitlines()
    return lines[0] if lines else ""


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> runner taking (spark, tables_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def load_target(args: argparse.Namespace):
    """The tables that the arguments of ``load`` name."""
    names = (args.purchases, args.valid_purchases)
    if args.database:
        if not (all(names) and args.quarantine):
            raise ValueError("--database needs --purchases, --valid-purchases and --quarantine")
        return named_tables.DatabaseTables(args.database, *names, args.quarantine, args.columns)
    if any(names):
        if not all(names):
            raise ValueError("name both --purchases and --valid-purchases, or neither")
        return named_tables.CatalogTables(*names, args.folder)
    return load.PurchaseTables(args.folder)


def run_load(spark: SparkSession, args: argparse.Namespace, target) -> None:
    files = csv_files.landed_objects(spark, args.files) if args.raw else spark.read.parquet(args.files)
    job = load.load_purchases_strict if args.strict else load.load_purchases
    print(f"{job(spark, files, target, args.glob).count()} purchases loaded")


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    source = streaming.file_stream(spark, args.source, spark.read.parquet(args.source).schema)
    trigger = {"availableNow": True} if args.catch_up else None
    STREAMS[args.job](source, args.output, args.checkpoint, trigger).awaitTermination()


def parser_of_arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    out = run.add_mutually_exclusive_group(required=True)
    out.add_argument("--output", help="write the result here as Parquet (replacing it)")
    out.add_argument("--show", type=int, metavar="N", help="print N rows of the result")
    to = sub.add_parser("load", help="load landed purchase files into tables you name")
    to.add_argument("files", help="landing table (Parquet), or with --raw a folder of CSV files")
    to.add_argument("--raw", action="store_true", help="FILES is a folder of CSV files")
    to.add_argument("--glob", default=landing.DEFAULT_GLOB, help="keys to load (default: %(default)s)")
    to.add_argument("--strict", action="store_true", help="fail on any bad row instead of setting it aside")
    where = to.add_mutually_exclusive_group(required=True)
    where.add_argument("--folder", help="root folder of versioned tables, or of the catalog tables named below")
    where.add_argument("--database", metavar="URL", help="JDBC URL of the database holding the tables named below")
    to.add_argument("--purchases", help="name of the purchases table")
    to.add_argument("--valid-purchases", help="name of the valid-purchases table")
    to.add_argument("--quarantine", help="folder for rejected rows (with --database)")
    to.add_argument("--columns", default=purchase_column_list(), help="column list of the database table (default: %(default)s)")
    stream = sub.add_parser("stream", help="keep an output up to date while files land")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("source", help="folder where Parquet files land; holds at least one")
    stream.add_argument("output")
    stream.add_argument("checkpoint", help="folder for the stream's progress")
    stream.add_argument("--catch-up", action="store_true", help="stop once all files present are read")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = parser_of_arguments()
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:38s} {describe(fn)}")
        return 0
    if args.command == "run" and args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'basketry list'")
    if args.command == "load":
        try:
            target = load_target(args)
        except ValueError as wrong:
            parser.error(str(wrong))
    spark = SparkSession.builder.appName(f"basketry-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "load":
        run_load(spark, args, target)
    elif args.command == "stream":
        run_stream(spark, args)
    else:
        result = available[args.job](spark, args.tables_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
