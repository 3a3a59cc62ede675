"""The daily incremental load behind a date cursor.

One run: read the cursor, take the feed records dated after it, curate them,
stage the batch as Parquet, append it to the curated target and only then
advance the cursor. Each step either completes or raises; a failure before the
cursor write leaves the cursor where it was, and the rerun skips rows that the
failed run had already appended, so the load can be repeated safely.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.cleaning import curate_feed
from crashlens.plans.feed import after_cursor
from crashlens.schema import CURATED_COLUMNS, CURATED_SCHEMA
from crashlens.sinks.writers import append_jdbc, append_parquet, write_parquet
from crashlens.functions.parsing import iso_date

log = logging.getLogger("crashlens.load")

CURSOR_SCHEMA = T.StructType([T.StructField("last_collision_date", T.StringType())])
CURSOR_PATTERN = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


class CursorStore:
    """The load cursor, ``{"last_collision_date": "yyyy-MM-dd"}``, kept as
    numbered JSON versions under one folder.

    A new value is written as a new version folder, so a failed write never
    damages the current one; readers take the highest committed version. The
    cursor never moves backwards.
    """

    _SCHEMA = T.StructType(CURSOR_SCHEMA.fields + [T.StructField("version", T.LongType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._ready = False

    def _versions(self) -> DataFrame:
        if not self._ready:
            # Creates the folder when it is missing and leaves stored versions
            # as they are, so reading never has to look for it first.
            empty = self.spark.createDataFrame([], self._SCHEMA)
            empty.write.mode("append").partitionBy("version").json(self.path)
            self._ready = True
        return self.spark.read.schema(self._SCHEMA).json(self.path)

    def read(self) -> str | None:
        latest = self._versions().orderBy(F.col("version").desc()).select("last_collision_date").first()
        return latest["last_collision_date"] if latest else None

    def _next_version(self) -> int:
        top = self._versions().agg(F.max("version")).first()[0]
        return 0 if top is None else top + 1

    def write(self, value: str) -> None:
        if not CURSOR_PATTERN.match(value or ""):
            raise ValueError(f"a cursor is a yyyy-MM-dd date, not {value!r}")
        current = self.read()
        if current is not None and value < current:
            raise ValueError(f"cursor would move backwards: {current} -> {value}")
        row = self.spark.createDataFrame([(value,)], CURSOR_SCHEMA)
        row.coalesce(1).write.mode("overwrite").json(
            os.path.join(self.path, f"version={self._next_version()}")
        )


@dataclass
class LoadResult:
    cursor_before: str
    cursor_after: str
    batch_rows: int
    max_crash_date: str | None
    staged_path: str | None


class ParquetTarget:
    """A curated table kept as a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return self.spark.read.schema(CURATED_SCHEMA).parquet(self.path)

    def append(self, batch: DataFrame) -> None:
        append_parquet(batch, self.path)


def id_ranges(low: int | None, high: int | None, parts: int) -> list[str]:
    """SQL conditions on ``collision_id`` that split a table whose ids lie between
    ``low`` and ``high`` into at most ``parts`` ranges. Every row meets exactly one:
    the first takes NULL ids too, and the outer ranges have no outer limit."""
    if low is None or high is None:
        return ["1 = 1"]
    limits = sorted({low + (high - low + 1) * k // parts for k in range(1, parts)} - {low})
    if not limits:
        return ["1 = 1"]
    inner = [f"collision_id >= {a} AND collision_id < {b}" for a, b in zip(limits, limits[1:])]
    return [f"collision_id < {limits[0]} OR collision_id IS NULL", *inner, f"collision_id >= {limits[-1]}"]


class JdbcTarget:
    """A curated table in a warehouse reached over JDBC.

    Reads push the projection to the database (only the columns the load
    compares) and run as ``connections`` ranges of ids; appends are written by
    the executors in parallel, each over its own connection.
    """

    def __init__(
        self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, connections: int = 32
    ):
        self.connections = connections
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = properties or {}

    def read(self) -> DataFrame:
        bounds = f"(SELECT min(collision_id) AS low, max(collision_id) AS high FROM {self.table}) bounds"
        low, high = self.spark.read.jdbc(self.url, bounds, properties=self.properties).first()
        ranges = id_ranges(low and int(low), high and int(high), self.connections)
        loaded = self.spark.read.jdbc(self.url, self.table, predicates=ranges, properties=self.properties)
        return loaded.select(*CURATED_COLUMNS)

    def append(self, batch: DataFrame) -> None:
        append_jdbc(batch, self.url, self.table, self.properties)


def not_yet_loaded(curated: DataFrame, loaded: DataFrame) -> DataFrame:
    """Curated rows that the target does not already hold.

    A row whose id is in the target is skipped; a row whose id did not cast
    is skipped only if an identical row is there (all 38 columns, NULL equal
    to NULL).

    The batch is small and the target large, so the target's ids are first
    reduced to those in the batch with a semi-join whose build side is the
    batch's distinct ids (broadcast by adaptive execution when it is small,
    shuffled otherwise); only that remainder meets the batch in the anti-join.
    """
    keyed = curated.where(F.col("collision_id").isNotNull())
    batch_ids = keyed.select("collision_id").distinct()
    loaded_ids = (
        loaded.select("collision_id")
        .where(F.col("collision_id").isNotNull())
        .join(batch_ids, "collision_id", "left_semi")
        .distinct()
    )
    fresh_keyed = keyed.join(loaded_ids, "collision_id", "left_anti")
    unkeyed = curated.where(F.col("collision_id").isNull())
    loaded_unkeyed = loaded.where(F.col("collision_id").isNull()).select(*CURATED_COLUMNS)
    cond = [unkeyed[c].eqNullSafe(loaded_unkeyed[c]) for c in CURATED_COLUMNS]
    fresh_unkeyed = unkeyed.join(loaded_unkeyed, cond, "left_anti")
    return fresh_keyed.unionByName(fresh_unkeyed)


def days_before(day: str, days: int) -> str:
    """The date so many days before a ``yyyy-MM-dd`` date."""
    return (date.fromisoformat(day) - timedelta(days=days)).isoformat()


def _batch_stats(batch: DataFrame, landing_path: str | None) -> tuple[DataFrame, dict]:
    """Row count and latest date of the raw batch.

    With ``landing_path`` the batch is first written to a new folder in it, its
    statistics observed on that same write, and the rest of the load reads the
    landed copy: a live source is fetched once, and a source that changes
    meanwhile cannot make the steps disagree. Nothing is written for an empty
    batch; finding that out reads no further than the first row.
    """
    metrics = [F.count(F.lit(1)).alias("rows"), F.max(iso_date("crash_date")).alias("max_date")]
    if landing_path is None:
        return batch, batch.agg(*metrics).first().asDict()
    if batch.isEmpty():
        return batch, {"rows": 0, "max_date": None}
    observation = Observation("raw_batch")
    folder = os.path.join(landing_path, f"extract={uuid.uuid4().hex}")
    write_parquet(batch.observe(observation, *metrics), folder)
    landed = batch.sparkSession.read.schema(batch.schema).parquet(folder)
    return landed, observation.get


def daily_load(
    spark: SparkSession,
    feed: DataFrame,
    cursor: CursorStore,
    target_path: str | ParquetTarget | JdbcTarget,
    staging_path: str,
    lookback_days: int = 0,
    landing_path: str | None = None,
) -> LoadResult:
    """Run one daily load of ``feed`` into a curated table.

    The target is a Parquet folder (a path) or a :class:`JdbcTarget`.

    ``feed`` is the extracted feed (landed pages or the paged source). Rows
    dated after the cursor (minus ``lookback_days``) form the batch; its row
    count and latest date are logged, and the latest date becomes the new
    cursor. An empty batch writes nothing to the target or staging and leaves
    the cursor as it is. With ``landing_path`` the raw batch is landed there
    once and the load works from that copy (use it with a live source).
    """
    before = cursor.read()
    if before is None:
        raise RuntimeError(f"no cursor stored under {cursor.path}")
    start = days_before(before, lookback_days)
    batch, stats = _batch_stats(after_cursor(feed, start), landing_path)
    log.info("raw batch after %s: %d rows, latest crash date %s", start, stats["rows"], stats["max_date"])
    if stats["rows"] == 0:
        return LoadResult(before, before, 0, None, None)
    target = ParquetTarget(spark, target_path) if isinstance(target_path, str) else target_path
    curated = curate_feed(batch)
    fresh = not_yet_loaded(curated, target.read())
    write_parquet(fresh, staging_path)
    target.append(spark.read.schema(CURATED_SCHEMA).parquet(staging_path))
    after = max(before, stats["max_date"].isoformat())
    cursor.write(after)
    return LoadResult(before, after, stats["rows"], stats["max_date"].isoformat(), staging_path)
