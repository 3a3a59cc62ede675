"""Cleaning and curation: from raw text records to typed crash rows.

Both inputs, the bulk export and the JSON feed, end in the same 38-column
curated shape. Every step is a projection or a filter, so curation is one
narrow stage: no shuffle, fused by whole-stage code generation, and filters on
the raw columns still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.calendar import calendar_columns
from crashlens.functions.parsing import iso_date, to_double, to_int, to_long, us_date, wall_clock
from crashlens.functions.severity import severity_category, total_fatalities, total_injuries
from crashlens.schema import COUNT_COLUMNS, CURATED_SCHEMA, RAW_COLUMNS


def drop_null_keys(df: DataFrame, key: str = "collision_id") -> DataFrame:
    """Rows whose key is present. Applied to the text, before any cast, so an id
    that is present but not a number survives (as NULL once cast)."""
    return df.where(F.col(key).isNotNull())


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def cast_columns(df: DataFrame, columns: list[str], to: str) -> DataFrame:
    """Cast whichever of ``columns`` exist; text that does not parse is NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast(to) for c in present})


def conform(df: DataFrame, missing: str = "null", keep: list[str] = ()) -> DataFrame:
    """The 38 curated columns in order, then any ``keep`` columns.

    A column absent from ``df`` becomes a typed NULL (``missing="null"``) or is
    left out (``missing="skip"``).
    """
    cols: list[Column] = []
    for field in CURATED_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif missing == "null":
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def _curated(
    df: DataFrame, crash_date: Column, location: Column, keep: list[str] = ()
) -> DataFrame:
    """Shared curation rules once the date and location rules are chosen."""
    typed = df.withColumns(
        {
            "collision_id": to_long("collision_id"),
            **{c: to_int(c) for c in COUNT_COLUMNS},
            "latitude": to_double("latitude"),
            "longitude": to_double("longitude"),
            "crash_date": crash_date,
            "location": location,
        }
    )
    stamped = typed.withColumn("crash_timestamp", wall_clock("crash_date", "crash_time"))
    derived = stamped.withColumns(
        {
            **calendar_columns("crash_timestamp"),
            "total_injuries": total_injuries(),
            "total_fatalities": total_fatalities(),
        }
    ).withColumn(
        "severity_category", severity_category("total_injuries", "total_fatalities")
    )
    return conform(derived, keep=keep)


def location_json(c: str = "location") -> Column:
    """The feed's location object as compact JSON text; NULL stays NULL.

    A map keeps its NULL values as ``null``; a struct leaves NULL fields out.
    """
    return F.to_json(F.col(c))


def curate_feed(records: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Feed records to curated rows.

    Rows without an id are dropped; repeated records stay. The date is the ISO
    text before ``T``; the location object is kept as JSON text. ``keep`` names
    input columns (such as landing columns) carried after the 38.
    """
    kept = drop_null_keys(records)
    if "location" not in kept.columns:
        location = F.lit(None).cast("string")
    elif isinstance(kept.schema["location"].dataType, (T.StructType, T.MapType)):
        location = location_json("location")
    else:
        location = F.col("location")
    return _curated(kept, iso_date("crash_date"), location, keep)


def curate_export(export: DataFrame) -> DataFrame:
    """Export lines to curated rows.

    Rows without an id are dropped; copies stay. The date is ``MM/dd/yyyy`` and
    the export's ``(lat, lon)`` location text is kept as it is.
    """
    kept = drop_null_keys(export)
    return _curated(kept, us_date("crash_date"), F.col("location"))


def clean_export(export: DataFrame) -> DataFrame:
    """The export in its cleaned, upper-case form: 29 columns and a timestamp.

    Rows without an id are dropped (copies stay). The eight counts become
    integers, the date a ``date``; every other column, the id included, is the
    text unchanged. ``CRASH_TIMESTAMP`` joins the date to the ``H:mm`` time.
    """
    kept = drop_null_keys(export)
    typed = kept.withColumns(
        {**{c: to_int(c) for c in COUNT_COLUMNS}, "crash_date": us_date("crash_date")}
    ).withColumn("crash_timestamp", wall_clock("crash_date", "crash_time"))
    return typed.select(
        *[F.col(c).alias(c.upper()) for c in [*RAW_COLUMNS, "crash_timestamp"]]
    )


def underscore_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, keeping their case."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; a column missing from
    a batch is NULL in its rows."""
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def drop_placeholders(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose ``column`` is present and not one of the placeholder
    ``values``, matched exactly (no trimming or case folding)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every one of ``columns`` is present."""
    return df.dropna(subset=list(columns))
