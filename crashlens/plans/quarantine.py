"""Quarantine: set rows that break validation rules aside, with their reasons.

The rows are written with all their raw columns and a ``reason`` column,
partitioned by reason, so each kind of defect can be inspected or replayed on
its own. The listing returned is read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.audits import export_violations
from crashlens.plans.feed import feed_violations
from crashlens.sinks.writers import write_parquet


def quarantine(violations: DataFrame, folder: str) -> DataFrame:
    """Write rule-breaking rows (one per rule) to ``folder``, replacing it, and
    return them as stored."""
    write_parquet(violations.hint("rebalance", "reason"), folder, partition_by=["reason"])
    # The schema is given, so a run that quarantines nothing reads back empty.
    return violations.sparkSession.read.schema(violations.schema).parquet(folder)


def quarantine_export(spark: SparkSession, export: DataFrame, folder: str) -> DataFrame:
    """Quarantine export lines; returns reason, id, date and time text."""
    stored = quarantine(export_violations(export), folder)
    return stored.select("reason", "collision_id", "crash_date", "crash_time")


def quarantine_feed(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Quarantine feed records; returns file name, row number and reason."""
    stored = quarantine(feed_violations(feed), folder)
    return stored.select("file_name", "row_no", "reason")
