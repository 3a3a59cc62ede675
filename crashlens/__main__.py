"""Command line: convert raw inputs, run jobs over a tables folder, run the daily load.

    python -m crashlens convert /data/crashes --export-csv /landing/export.csv
    python -m crashlens list
    python -m crashlens run borough_counts /data/crashes --show 20
    python -m crashlens run daily_borough_counts /data/crashes --out /data/reports/daily --format parquet
    python -m crashlens load --api https://host/resource.json --cursor /state/cursor \
        --target /warehouse/collisions --staging /staging/collisions

Under spark-submit the session comes from the submit settings; jobs that write
need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from crashlens import jobs
from crashlens.plans.loads import CursorStore, JdbcTarget, daily_load, days_before
from crashlens.sources import feed_api, read_feed_pages
from crashlens.sources.tables import convert_export, convert_feed


def available_jobs() -> dict:
    """Every job of :mod:`crashlens.jobs`: functions of (spark, tables_dir, ...) returning a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in (DataFrame, "DataFrame"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    load = sub.add_parser("load", help="run the daily incremental load")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--api", help="URL of the paged feed")
    source.add_argument("--landed", help="folder of landed JSON page files")
    load.add_argument("--cursor", required=True, help="cursor store folder")
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--target", help="curated Parquet table to append to")
    target.add_argument("--jdbc-url", help="JDBC URL of the warehouse holding the curated table")
    load.add_argument("--jdbc-table", default="collisions", help="curated table name in the warehouse")
    load.add_argument("--staging", required=True, help="staging folder, replaced each run")
    load.add_argument("--page-size", type=int, default=feed_api.PAGE_SIZE)
    load.add_argument("--lookback-days", type=int, default=0)
    convert = sub.add_parser("convert", help="convert raw inputs into a tables folder")
    convert.add_argument("tables_dir")
    convert.add_argument("--export-csv", help="the bulk CSV export")
    convert.add_argument("--feed-pages", help="folder of landed JSON feed pages")
    args = parser.parse_args(argv)

    if args.command == "convert":
        spark = SparkSession.builder.appName("crashlens-convert").getOrCreate()
        if args.export_csv:
            convert_export(spark, args.export_csv, args.tables_dir)
        if args.feed_pages:
            convert_feed(spark, args.feed_pages, args.tables_dir)
        return 0

    if args.command == "load":
        spark = SparkSession.builder.appName("crashlens-daily-load").getOrCreate()
        cursor = CursorStore(spark, args.cursor)
        if args.api:
            stored = cursor.read()
            start = days_before(stored, args.lookback_days) if stored else None
            extract = feed_api.read_feed_api(spark, args.api, start, args.page_size)
        else:
            extract = read_feed_pages(spark, args.landed)
        # A live feed is landed once beside the staging folder and loaded from there.
        landing = f"{args.staging.rstrip('/')}_extract" if args.api else None
        target = args.target or JdbcTarget(spark, args.jdbc_url, args.jdbc_table)
        result = daily_load(
            spark, extract, cursor, target, args.staging, args.lookback_days, landing_path=landing
        )
        print(result)
        return 0

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m crashlens list`")
    spark = SparkSession.builder.appName(f"crashlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
