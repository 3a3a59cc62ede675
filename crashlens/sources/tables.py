"""Reading the stored crash tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares its schema, so a scan never samples files to infer one and
the Parquet reader can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.schema import CURATED_SCHEMA, FEED_SCHEMA, RAW_SCHEMA
from crashlens.sources.files import read_export_csv, read_feed_pages

LOAD_STATE_SCHEMA = T.StructType([T.StructField("last_collision_date", T.StringType())])

TABLE_SCHEMAS = {
    "crash_reports": RAW_SCHEMA,
    "feed_pages": FEED_SCHEMA,
    "warehouse_collisions": CURATED_SCHEMA,
    "load_state": LOAD_STATE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, with its declared schema when the library knows it."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def crash_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw bulk export: 29 text columns, one row per exported line."""
    return read_table(spark, tables_dir, "crash_reports")


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed records with their landing columns."""
    return read_table(spark, tables_dir, "feed_pages")


def warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table that daily loads append to."""
    return read_table(spark, tables_dir, "warehouse_collisions")


def load_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row stored load cursor."""
    return read_table(spark, tables_dir, "load_state")


def convert_export(spark: SparkSession, csv_path: str, tables_dir: str, multiline: bool = True) -> None:
    """Convert a CSV export into the ``crash_reports`` table of a tables folder.

    A multi-line CSV cannot be split, so it is read once and written as
    Parquet, which every report then scans in parallel with pushdown.
    """
    read_export_csv(spark, csv_path, multiline).write.mode("overwrite").parquet(
        table_path(tables_dir, "crash_reports")
    )


def convert_feed(spark: SparkSession, landing_path: str, tables_dir: str, page_array: bool = True) -> None:
    """Convert landed JSON feed pages into the ``feed_pages`` table."""
    read_feed_pages(spark, landing_path, page_array).write.mode("overwrite").parquet(
        table_path(tables_dir, "feed_pages")
    )
