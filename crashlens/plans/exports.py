"""Writing curated and cleaned data out: catalog table, CSV, year layout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.cleaning import clean_export
from crashlens.plans.sqltext import COUNTS, sql_curated, sql_int, sql_timestamp, sql_us_date
from crashlens.schema import RAW_COLUMNS
from crashlens.sinks.writers import save_table, write_csv, write_parquet

log = logging.getLogger("crashlens.export")


def export_audit(raw: DataFrame) -> dict:
    """Counts of the raw export's audits in one job: rows, surplus exact
    copies, repeated ids (NULL ids one group), and NULL ids, dates and times.

    Rows are counted per distinct row first and then per id, two partial
    aggregations that never gather a repeated row or id in one task. A row is
    known by a digest of its text, so that whole rows are not shuffled.
    """
    text = F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"})
    flagged = (
        raw.select(
            "collision_id", F.unhex(F.sha2(text, 256)).alias("row"),
            F.col("crash_date").isNull().alias("no_date"), F.col("crash_time").isNull().alias("no_time"),
        )
        .groupBy("collision_id", "row", "no_date", "no_time")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "collision_id", "n",
            F.when(F.col("no_date"), F.col("n")).otherwise(0).alias("null_dates"),
            F.when(F.col("no_time"), F.col("n")).otherwise(0).alias("null_times"),
        )
    )
    per_id = flagged.groupBy("collision_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("null_dates").alias("null_dates"),
        F.sum("null_times").alias("null_times"),
    )
    totals = per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("collision_id").isNull(), F.col("rows"))), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum("null_dates"), F.lit(0)).alias("null_dates"),
        F.coalesce(F.sum("null_times"), F.lit(0)).alias("null_times"),
    ).first()
    out = totals.asDict()
    out["surplus_copies"] = out["rows"] - out.pop("distinct_rows")
    return out


def audit_and_export(spark: SparkSession, raw: DataFrame, table: str, csv_path: str) -> DataFrame:
    """Audit the raw export, clean it, save it as a managed table and as CSV.

    The audits read the raw rows before anything is dropped and are logged;
    the cleaned rows replace ``table`` and the CSV folder.
    """
    audit = export_audit(raw)
    log.info("export audit: %s", audit)
    cleaned = clean_export(raw)
    save_table(cleaned, table)
    write_csv(spark.table(table), csv_path)
    return spark.table(table)


def partition_by_year(loaded: DataFrame, folder: str) -> DataFrame:
    """Rewrite ``loaded`` as Parquet partitioned by its stored ``year`` (NULL
    its own partition), replacing ``folder``; rows per partition as read back.

    A ``rebalance`` hint on the year lets adaptive execution cluster rows by
    year before the write, splitting a year that holds a large share of the
    rows over several tasks and merging small ones, so files stay few and
    evenly sized.
    """
    write_parquet(loaded.hint("rebalance", "year"), folder, partition_by=["year"])
    back = loaded.sparkSession.read.schema(loaded.schema).parquet(folder)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


CURATE_EXPORT_SQL = sql_curated("crash_reports", sql_us_date("crash_date"), "location")

_UPPER = ", ".join(
    f"{sql_us_date(c)} AS {c.upper()}" if c == "crash_date"
    else f"{sql_int(c)} AS {c.upper()}" if c in COUNTS
    else f"{c} AS {c.upper()}"
    for c in RAW_COLUMNS
)
CLEAN_EXPORT_SQL = f"""
SELECT {_UPPER}, {sql_timestamp(sql_us_date('crash_date'), 'crash_time')} AS CRASH_TIMESTAMP
FROM crash_reports WHERE collision_id IS NOT NULL
"""

WAREHOUSE_YEAR_PARTITIONS_SQL = """
SELECT year, count(*) AS row_count FROM warehouse_collisions GROUP BY year
"""
