"""The feed as a restartable stream of landed files.

Each job reads landed page files with the declared feed schema, processes what
has landed since its last run and stops (``availableNow``). The checkpoint
records which files were processed, so a restart after any file resumes with
the next one and no file is processed twice. Appending jobs use the Parquet
file sink, whose own log commits each micro-batch exactly once. Jobs over the
newest version of each crash keep it in the stream's state and publish a table
from there at the end of a run. The fetch-day monitor writes each micro-batch
into a ``batch_id=N`` folder, replaced when a batch is replayed.
"""

from __future__ import annotations

import math
import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, PySparkException

from crashlens.functions.common import sum_or_zero
from crashlens.functions.parsing import iso_date
from crashlens.operators.cleaning import curate_feed
from crashlens.plans.feed import CURATE_FEED_SQL, FEED_LOCATION_SQL
from crashlens.plans.sqltext import sql_curated, sql_iso_date
from crashlens.schema import CURATED_SCHEMA, FEED_SCHEMA
from crashlens.sinks.versioned import VersionedTable

VERSION_ORDER = ["fetched_at", "file_name", "row_no"]
LATE_AFTER_DAYS = 7


def read_landed(
    spark: SparkSession,
    path: str,
    fmt: str = "json",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    page_array: bool = True,
    most_batches: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the landed feed files under ``path``.

    Files are taken oldest first. ``fmt`` is ``json`` for page files as the
    fetcher lands them (one JSON array per file with ``page_array``, else one
    record per line) or ``parquet`` for a converted landing area. A page that
    cannot be read stops the run; once it is repaired, the next run loads it.

    Every micro-batch has a fixed cost, so a long backlog taken in small ones is
    slow. With ``most_batches`` a micro-batch takes more than
    ``max_files_per_trigger`` files where a run would need more batches than that.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt).option("latestFirst", False)
    if fmt == "json":
        reader = reader.option("multiLine", page_array).option("mode", "FAILFAST")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if most_batches:
        stored = spark.read.schema(FEED_SCHEMA).format(fmt)
        files = (stored.option("pathGlobFilter", file_glob) if file_glob else stored).load(path).inputFiles()
        max_files_per_trigger = max(max_files_per_trigger or 1, math.ceil(len(files) / most_batches))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each micro-batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_stateful(updates: DataFrame, checkpoint: str) -> None:
    """Bring the state behind ``updates`` up to date.

    A new stream keeps its state on the executors' disks, as one row per crash
    outgrows their memory; an older checkpoint stays with the store it began with.
    """
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        _run(updates.writeStream.outputMode("update").format("noop"), checkpoint)
    finally:
        conf.set(STATE_STORE, before)


def _has_batches(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether any batch output was written under ``path``."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False
    return True


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under ``path``; empty when no batch was written yet."""
    if not _has_batches(spark, path, schema):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- curated load ----------------------------------------------------------------


def load_available(landed: DataFrame, target: str, checkpoint: str) -> None:
    """Curate every landed record not yet processed and append it to the
    Parquet folder ``target``; stop when nothing is left."""
    writer = curate_feed(landed).writeStream.format("parquet").outputMode("append")
    _run(writer.option("path", target), checkpoint)


# --- newest version of every crash ---------------------------------------------


def newest_version_updates(landed: DataFrame) -> DataFrame:
    """Streaming aggregation keeping the newest curated version per crash id.

    The state holds one row per id; each micro-batch emits the ids whose
    newest version changed (update mode). Late records replace older versions
    whatever their crash date.
    """
    curated = curate_feed(landed, keep=VERSION_ORDER).where(F.col("collision_id").isNotNull())
    others = [c for c in curated.columns if c != "collision_id"]
    newest = curated.groupBy("collision_id").agg(
        F.max_by(F.struct(*others), F.struct(*VERSION_ORDER)).alias("_row")
    )
    return newest.select("collision_id", "_row.*")


def _newest_in_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """The newest version per crash id, read from the state of a stopped stream;
    None if it has not processed anything yet."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as err:
        if err.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return None
    newest = state.schema["value"].dataType.names[0]
    return state.select("key.collision_id", F.col("value")[newest].alias("newest")).select("collision_id", "newest.*")


VERSIONS_SCHEMA = T.StructType([*CURATED_SCHEMA.fields, T.StructField("fetched_at", T.TimestampNTZType())])


def keep_latest_versions(landed: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Maintain a table with the newest version of every crash and its fetch time.

    The stream's state holds that version, so late and amended records are
    settled there. When nothing is left to process the table takes over the
    state's rows; a run that fails before that is made good by the next one.
    """
    _run_stateful(newest_version_updates(landed), checkpoint)
    newest = _newest_in_state(landed.sparkSession, checkpoint)
    if newest is not None:
        table.replace(newest.select(*VERSIONS_SCHEMA.fieldNames()))


# --- running counts per crash date and borough ---------------------------------

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("crash_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("crashes", T.LongType()),
        T.StructField("injured", T.LongType()),
        T.StructField("killed", T.LongType()),
    ]
)


def counted_updates(landed: DataFrame) -> DataFrame:
    """Streaming aggregation: per crash id, the newest version's date, borough
    and casualty counts. The state store keeps one small row per id."""
    curated = curate_feed(landed, keep=VERSION_ORDER).where(F.col("collision_id").isNotNull())
    counted = F.struct("crash_date", "borough", "number_of_persons_injured", "number_of_persons_killed")
    newest = curated.groupBy("collision_id").agg(F.max_by(counted, F.struct(*VERSION_ORDER)).alias("_row"))
    return newest.select("collision_id", "_row.*")


def keep_daily_borough_counts(landed: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Maintain a table of crashes, injured and killed per crash date and borough.

    Every crash counts once, as its newest version in the stream's state says. An
    amended record replaces the version there, so nothing that was counted before
    has to be looked up and taken back; no micro-batch reads an earlier one.
    """
    _run_stateful(counted_updates(landed), checkpoint)
    newest = _newest_in_state(landed.sparkSession, checkpoint)
    if newest is not None:
        dated = newest.where(F.col("crash_date").isNotNull())
        table.replace(
            dated.groupBy("crash_date", "borough").agg(
                F.count(F.lit(1)).alias("crashes"),
                sum_or_zero("number_of_persons_injured").alias("injured"),
                sum_or_zero("number_of_persons_killed").alias("killed"),
            )
        )


# --- late arrivals and the fetch-day monitor -----------------------------------


def _with_lateness(landed: DataFrame) -> DataFrame:
    return landed.withColumn("_crash_date", iso_date("crash_date")).withColumn(
        "days_late", F.datediff(F.to_date("fetched_at"), F.col("_crash_date")).cast("int")
    )


def late_arrivals(landed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Records that landed more than ``days`` days after their crash date."""
    return (
        _with_lateness(landed)
        .where(F.col("days_late") > days)
        .select(
            "file_name",
            "row_no",
            "collision_id",
            F.col("_crash_date").alias("crash_date"),
            "fetched_at",
            "days_late",
        )
    )


LATE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("collision_id", T.StringType()),
        T.StructField("crash_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("days_late", T.IntegerType()),
    ]
)


def keep_late_arrivals(landed: DataFrame, target: str, checkpoint: str) -> None:
    """Append late records to the Parquet folder ``target`` as they land."""
    writer = late_arrivals(landed).writeStream.format("parquet").outputMode("append")
    _run(writer.option("path", target), checkpoint)


_FILE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("null_ids", T.LongType()),
        T.StructField("late_records", T.LongType()),
        T.StructField("max_days_late", T.IntegerType()),
    ]
)


def keep_fetch_day_stats(landed: DataFrame, stats_path: str, checkpoint: str) -> None:
    """Per micro-batch, partial statistics per (fetch date, file) are written;
    a file split over several batches is merged when the summary is read."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stats = (
            _with_lateness(batch)
            .groupBy(F.to_date("fetched_at").alias("fetch_date"), "file_name")
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("collision_id").isNull(), 1)).alias("null_ids"),
                F.count(F.when(F.col("days_late") > LATE_AFTER_DAYS, 1)).alias("late_records"),
                F.max("days_late").alias("max_days_late"),
            )
        )
        _batch_writer(stats_path)(stats, batch_id)

    _run(landed.writeStream.foreachBatch(write), checkpoint)


def fetch_day_summary(spark: SparkSession, stats_path: str) -> DataFrame:
    """Per fetch date: files, records, missing ids, late records, worst delay."""
    stats = _read_batches(spark, stats_path, _FILE_STATS_SCHEMA)
    per_file = stats.groupBy("fetch_date", "file_name").agg(
        F.sum("records").alias("records"),
        F.sum("null_ids").alias("null_ids"),
        F.sum("late_records").alias("late_records"),
        F.max("max_days_late").alias("max_days_late"),
    )
    return per_file.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("null_ids").cast("bigint").alias("null_ids"),
        F.sum("late_records").cast("bigint").alias("late_records"),
        F.max("max_days_late").cast("int").alias("max_days_late"),
    )


# --- reference SQL: the final state once every landed file is processed ----------


_FEED_DATE = sql_iso_date("crash_date")

INCREMENTAL_STREAM_LOAD_SQL = CURATE_FEED_SQL

STREAM_LATEST_VERSIONS_SQL = f"""
SELECT * EXCLUDE (_f, _r, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY fetched_at DESC, _f DESC, _r DESC) AS rn
  FROM ({sql_curated('feed_pages', _FEED_DATE, FEED_LOCATION_SQL, extra='fetched_at, file_name AS _f, row_no AS _r')})
  WHERE collision_id IS NOT NULL
) WHERE rn = 1
"""

STREAM_DAILY_BOROUGH_COUNTS_SQL = f"""
SELECT crash_date, borough, count(*) AS crashes,
       CAST(coalesce(sum(number_of_persons_injured), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum(number_of_persons_killed), 0) AS BIGINT) AS killed
FROM ({STREAM_LATEST_VERSIONS_SQL}) WHERE crash_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_LATE_ARRIVALS_SQL = f"""
SELECT file_name, row_no, collision_id, {_FEED_DATE} AS crash_date, fetched_at,
       CAST(date_diff('day', {_FEED_DATE}, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late
FROM feed_pages WHERE date_diff('day', {_FEED_DATE}, CAST(fetched_at AS DATE)) > 7
"""

STREAM_FETCH_DAY_SUMMARY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_date, count(DISTINCT file_name) AS files, count(*) AS records,
       count(*) FILTER (WHERE collision_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE date_diff('day', {_FEED_DATE}, CAST(fetched_at AS DATE)) > 7) AS late_records,
       CAST(max(date_diff('day', {_FEED_DATE}, CAST(fetched_at AS DATE))) AS INTEGER) AS max_days_late
FROM feed_pages GROUP BY 1
"""
