"""The history of every crash: each version the feed delivered and when it was current.

The history is a table in two parts. Closed versions are only ever added to; the
open ones, one row per crash, are replaced by each run. A run takes the feed rows
that came after the last one it has recorded, so repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.cleaning import curate_feed
from crashlens.plans.feed import FEED_LOCATION_SQL, VERSION_ORDER
from crashlens.plans.sqltext import sql_curated, sql_iso_date
from crashlens.schema import CURATED_COLUMNS, CURATED_SCHEMA, LANDING_SCHEMA
from crashlens.sinks.versioned import VersionedTable
from crashlens.workspace import cut_lineage

HISTORY_SCHEMA = T.StructType(
    [
        *CURATED_SCHEMA.fields,
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)
RECORDED_SCHEMA = T.StructType([LANDING_SCHEMA[c] for c in VERSION_ORDER])
CLOSED, OPEN, RECORDED = "closed", "open", "recorded"


def _changes(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows that differ from the one before them, in any curated column (NULL equal to NULL)."""
    content = F.struct(*[F.col(c) for c in CURATED_COLUMNS])
    before = F.lag(content).over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_changed", ~before.eqNullSafe(content)).where("_changed").drop("_changed")


def versions(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """The open versions in ``known`` and those that the curated ``deliveries`` add,
    each with the time the next one replaced it.

    Deliveries of a crash within one landed page are reduced first. A page is
    small, so a crash that is sent again and again reaches the task that numbers
    its versions with few rows for each page.
    """
    page = ["collision_id", "fetched_at", "file_name"]
    new = _changes(deliveries, page, ["row_no"]).withColumns({"_known": F.lit(0), "version": F.lit(0)})
    stored = known.select(
        *CURATED_COLUMNS, F.col("valid_from").alias("fetched_at"), F.lit("").alias("file_name"),
        F.lit(0).alias("row_no"), F.lit(1).alias("_known"), "version",
    )
    order = [F.col("_known").desc(), *VERSION_ORDER]
    rows = _changes(stored.unionByName(new), ["collision_id"], order)
    crash = Window.partitionBy("collision_id").orderBy(*order)
    first = F.first("version").over(crash)
    number = F.row_number().over(crash) + F.when(first > 0, first - 1).otherwise(0)
    return rows.select(
        *CURATED_COLUMNS, number.cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(crash).alias("valid_to"),
    )


def _after(row: T.Row | None) -> Column:
    """Feed rows that come after ``row`` in the order of delivery."""
    if row is None:
        return F.lit(True)
    last = [F.lit(str(row[c])).cast(RECORDED_SCHEMA[c].dataType).alias(c) for c in VERSION_ORDER]
    return (F.col("fetched_at") >= last[0]) & (F.struct(*VERSION_ORDER) > F.struct(*last))


def record_versions(table: VersionedTable, feed: DataFrame) -> None:
    """Add to the history what ``feed`` delivered since the last run.

    Rows whose id is not an integer are left out. Versions that a new one replaces
    are closed; crashes without news keep their open version as it is.
    """
    last = table.read(RECORDED_SCHEMA, RECORDED).first()
    news = feed.where(_after(last))
    newest = news.agg(F.max(F.struct(*VERSION_ORDER)).alias("row")).where("row IS NOT NULL").select("row.*")
    if newest.first() is None:
        return
    deliveries = curate_feed(news, keep=VERSION_ORDER).where(F.col("collision_id").isNotNull())
    known = table.read(HISTORY_SCHEMA, OPEN)
    ids = deliveries.select("collision_id").distinct()
    touched = cut_lineage(versions(deliveries, known.join(ids, "collision_id", "left_semi")))
    same = known.join(ids, "collision_id", "left_anti").select(*HISTORY_SCHEMA.fieldNames())
    table.change(
        replace={OPEN: touched.where(F.col("valid_to").isNull()).unionByName(same), RECORDED: newest},
        append={CLOSED: touched.where(F.col("valid_to").isNotNull())},
    )


def history(table: VersionedTable) -> DataFrame:
    """Every version of every crash with its period; ``valid_to`` is NULL for the current one."""
    return table.read(HISTORY_SCHEMA, CLOSED).unionByName(table.read(HISTORY_SCHEMA, OPEN))


_ROWS = sql_curated("feed_pages", sql_iso_date("crash_date"), FEED_LOCATION_SQL, extra="fetched_at AS _t, file_name AS _f, row_no AS _r")
_CONTENT = f"struct_pack({', '.join(CURATED_COLUMNS)})"

CRASH_VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, lag({_CONTENT}) OVER (PARTITION BY collision_id ORDER BY _t, _f, _r) AS _before
  FROM ({_ROWS}) WHERE collision_id IS NOT NULL
), v AS (SELECT * FROM r WHERE _before IS NULL OR _before IS DISTINCT FROM {_CONTENT})
SELECT * EXCLUDE (_t, _f, _r, _before),
       CAST(row_number() OVER (PARTITION BY collision_id ORDER BY _t, _f, _r) AS INTEGER) AS version,
       _t AS valid_from, lead(_t) OVER (PARTITION BY collision_id ORDER BY _t, _f, _r) AS valid_to
FROM v
"""
