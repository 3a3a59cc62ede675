"""Sinks: Parquet folders, catalog tables, CSV folders and JDBC tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

#: Lines of one CSV file. A file with line breaks in its fields is read by a single task.
CSV_LINES = 250_000


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet folder with ``df``, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add ``df`` to a Parquet folder."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a folder with headed CSV files that hold every value as it is.

    Outer spaces stay, quotes are doubled, and an empty string is a quoted
    empty field while NULL is a bare one, so ``read_export_csv`` and other
    readers can tell them apart. Files have at most ``CSV_LINES`` lines, however
    many rows a task writes, so they can be read back by many tasks.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", CSV_LINES)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def save_table(df: DataFrame, name: str) -> None:
    """Replace a managed Parquet table ``database.table`` in the catalog.

    A database that does not exist yet is created in a folder of its own in the
    session's warehouse, clear of folders that sessions with another catalog left.
    """
    spark = df.sparkSession
    if "." in name:
        database = name.split(".", 1)[0]
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a JDBC table.

    Executors write their partitions in parallel over their own connections. A
    table created by this call has text columns without a length limit.
    """
    df.write.mode("append").jdbc(url, table, properties=properties or {})
