"""File sources: the CSV export and landed JSON feed pages.

Both are read with declared schemas. Inference is avoided: it costs a pass over
the data, turns ``H:mm`` into timestamps and zip codes into numbers, and guesses
each JSON page separately so that pages missing a key no longer union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import FEED_SCHEMA, RAW_SCHEMA

# Export header -> canonical name. Lower-casing and replacing spaces gives the
# canonical name for every column except the first two vehicle slots, which the
# curated table names without an underscore before the digit.
_HEADER_EXCEPTIONS = {
    "VEHICLE TYPE CODE 1": "vehicle_type_code1",
    "VEHICLE TYPE CODE 2": "vehicle_type_code2",
}


def canonical_name(header: str) -> str:
    """Canonical column name of an export header."""
    if header in _HEADER_EXCEPTIONS:
        return _HEADER_EXCEPTIONS[header]
    return header.strip().lower().replace(" ", "_")


def read_export_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The headed CSV export as 29 text columns with canonical names.

    The export's columns come in a fixed order, so the declared schema is
    applied by position and the header line only marks the first row. Bare
    empty fields become NULL, quoted ones stay empty text, and quoted commas
    stay in their field. With
    ``multiline`` (the default) a quoted line break stays inside one field;
    such a file cannot be split, so large exports should be converted to
    Parquet once and reported from there.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .schema(RAW_SCHEMA)
        .csv(path)
    )


def read_feed_pages(spark: SparkSession, path: str, page_array: bool = True) -> DataFrame:
    """Landed JSON feed pages under ``path`` with the declared feed schema.

    A page file holds one JSON array of records (``page_array``) or one record
    per line. Keys absent from a page become typed NULL columns. Each record may
    carry its landing columns (``file_name``, ``page_no``, ``row_no``,
    ``fetched_at``); when ``file_name`` is absent it is taken from the file the
    record was read from.
    """
    df = (
        spark.read.schema(FEED_SCHEMA)
        .option("multiLine", page_array)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return df.withColumn(
        "file_name", F.coalesce(F.col("file_name"), F.col("_metadata.file_path"))
    )
