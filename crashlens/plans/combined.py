"""Reports across both inputs and by severity share.

The export holds the history and the feed the recent days; their ids do not
overlap, so the curated export and the newest version of every feed crash
together form one curated crash table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import count_if
from crashlens.functions.parsing import us_date, wall_clock
from crashlens.functions.severity import is_severe, severity
from crashlens.operators.cleaning import curate_export, drop_null_keys
from crashlens.plans.exports import CURATE_EXPORT_SQL
from crashlens.plans.feed import latest_versions
from crashlens.plans.severity import typed_counts
from crashlens.plans.sqltext import sql_hour, sql_severity, sql_us_date
from crashlens.streaming.feed_stream import STREAM_LATEST_VERSIONS_SQL
from crashlens.schema import BOROUGHS, CURATED_COLUMNS, FATALITY


def all_curated_crashes(export: DataFrame, feed: DataFrame) -> DataFrame:
    """The curated export (copies kept) and the newest version of every feed
    crash, in the 38 curated columns, tagged with their ``source``."""
    from_export = curate_export(export).withColumn("source", F.lit("export"))
    from_feed = latest_versions(feed).withColumn("source", F.lit("feed"))
    return from_export.unionByName(from_feed).select(*CURATED_COLUMNS, "source")


def borough_severity_share(crashes: DataFrame) -> DataFrame:
    """Per borough (the five labels as written): crashes, severe and fatal
    crashes by the final rule, and their shares in percent."""
    rows = typed_counts(crashes).where(F.col("borough").isin(*BOROUGHS)).select(
        "borough", severity("any_casualty").alias("severity")
    )
    sums = rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("crashes"),
        count_if(is_severe("severity")).alias("severe_crashes"),
        count_if(F.col("severity") == FATALITY).alias("fatal_crashes"),
    )
    return sums.withColumns(
        {
            "severe_pct": F.col("severe_crashes").cast("double") * 100.0 / F.col("crashes"),
            "fatal_pct": F.col("fatal_crashes").cast("double") * 100.0 / F.col("crashes"),
        }
    ).orderBy(F.col("severe_pct").desc(), "borough")


def hourly_severity_profile(crashes: DataFrame) -> DataFrame:
    """Per hour of day (crashes with an id and a valid date and time): crashes,
    severe and fatal crashes by the final rule, in hour order."""
    dated = typed_counts(drop_null_keys(crashes)).withColumn("_date", us_date("crash_date"))
    rows = dated.select(
        F.hour(wall_clock("_date", "crash_time")).alias("hour"),
        severity("any_casualty").alias("severity"),
    ).where(F.col("hour").isNotNull())
    return (
        rows.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            count_if(is_severe("severity")).alias("severe_crashes"),
            count_if(F.col("severity") == FATALITY).alias("fatal_crashes"),
        )
        .orderBy("hour")
    )


ALL_CURATED_CRASHES_SQL = f"""
SELECT *, 'export' AS source FROM ({CURATE_EXPORT_SQL})
UNION ALL
SELECT * EXCLUDE (fetched_at), 'feed' AS source FROM ({STREAM_LATEST_VERSIONS_SQL})
"""

BOROUGH_SEVERITY_SHARE_SQL = f"""
WITH s AS (SELECT borough, {sql_severity('any_casualty')} AS sev FROM crash_reports
           WHERE borough IN ('BROOKLYN', 'QUEENS', 'MANHATTAN', 'BRONX', 'STATEN ISLAND'))
SELECT borough, count(*) AS crashes,
       count(*) FILTER (WHERE sev IN ('Fatality', 'Serious Injury')) AS severe_crashes,
       count(*) FILTER (WHERE sev = 'Fatality') AS fatal_crashes,
       100.0 * count(*) FILTER (WHERE sev IN ('Fatality', 'Serious Injury')) / count(*) AS severe_pct,
       100.0 * count(*) FILTER (WHERE sev = 'Fatality') / count(*) AS fatal_pct
FROM s GROUP BY borough ORDER BY severe_pct DESC, borough
"""

HOURLY_SEVERITY_PROFILE_SQL = f"""
WITH s AS (SELECT {sql_hour('crash_time')} AS hour, {sql_severity('any_casualty')} AS sev
           FROM crash_reports
           WHERE collision_id IS NOT NULL AND {sql_us_date('crash_date')} IS NOT NULL)
SELECT hour, count(*) AS crashes,
       count(*) FILTER (WHERE sev IN ('Fatality', 'Serious Injury')) AS severe_crashes,
       count(*) FILTER (WHERE sev = 'Fatality') AS fatal_crashes
FROM s WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
"""
