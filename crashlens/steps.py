"""Single building blocks run over the stored tables.

Each function applies one step of the curation and reporting chain (a filter,
a cast, a derived column, a reshape, an aggregate, a sink) to the tables in a
folder and returns its result, so that every step can be inspected, timed and
tested on its own. The reports in :mod:`crashlens.jobs` chain these steps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.calendar import is_weekend as weekend_flag
from crashlens.functions.calendar import with_calendar
from crashlens.functions.calendar import time_of_day as day_band
from crashlens.functions.parsing import iso_date, to_double, to_int, us_date, wall_clock
from crashlens.functions.severity import (
    involves_vulnerable,
    severity,
    severity_category as category,
    speeding_flag as speeding,
    total_fatalities as fatalities,
    total_injuries as injuries,
    vehicle_only,
)
from crashlens.functions.text import fill_label
from crashlens.operators import cleaning
from crashlens.operators.ranking import count_by, ranked, top_k as first_k, top_k_per_group as first_k_per_group
from crashlens.operators.reshape import melt_slots
from crashlens.operators.rows import distinct_rows as distinct
from crashlens.plans import feed as feed_plans
from crashlens.plans.location import located
from crashlens.plans.exports import CLEAN_EXPORT_SQL, CURATE_EXPORT_SQL
from crashlens.plans.feed import CURATE_FEED_SQL
from crashlens.plans import severity as severity_plans
from crashlens.plans.severity import typed_counts
from crashlens.plans import sqltext as q
from crashlens.schema import (
    COUNT_COLUMNS,
    CURATED_SCHEMA,
    FACTOR_COLUMNS,
    PLACEHOLDER_BOROUGH,
    UNKNOWN_VEHICLE,
    VEHICLE_COLUMNS,
)
from crashlens.sinks.writers import save_table, write_csv, write_parquet
from crashlens.sources.tables import crash_reports, feed_pages, load_state
from crashlens.workspace import run_folder


def _cursor(spark: SparkSession, tables_dir: str) -> str:
    return load_state(spark, tables_dir).first()["last_collision_date"]


# --- filters ------------------------------------------------------------------------


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that have a collision id (text checked before any cast)."""
    return cleaning.drop_null_keys(crash_reports(spark, tables_dir))


def filter_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with both coordinates; (0, 0) kept."""
    return located(crash_reports(spark, tables_dir))


def filter_valid_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with both coordinates, exactly (0, 0) left out."""
    return located(crash_reports(spark, tables_dir), drop_origin=True)


def filter_named_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines naming both an on-street and a cross-street."""
    return crash_reports(spark, tables_dir).dropna(subset=["on_street_name", "cross_street_name"])


def filter_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose borough is present and not the '0' placeholder."""
    df = crash_reports(spark, tables_dir)
    return df.where(F.col("borough").isNotNull() & (F.col("borough") != PLACEHOLDER_BOROUGH))


def filter_severe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines labelled Fatality or Serious Injury by the final rule."""
    return severity_plans.severe(crash_reports(spark, tables_dir))


def filter_vulnerable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines where a pedestrian or cyclist was hurt."""
    return typed_counts(crash_reports(spark, tables_dir)).where(involves_vulnerable())


def filter_vehicle_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines where no pedestrian or cyclist was hurt (all four counts 0)."""
    return typed_counts(crash_reports(spark, tables_dir)).where(vehicle_only())


def filter_fatal_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located export lines with people killed; (0, 0) kept."""
    return located(typed_counts(crash_reports(spark, tables_dir))).where(
        F.col("number_of_persons_killed") > 0
    )


# --- casts and derived columns --------------------------------------------------------


def cast_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id and the eight counts as integers (NULL when not an integer)."""
    df = crash_reports(spark, tables_dir)
    return df.select(to_int("collision_id").alias("collision_id"), *[to_int(c).alias(c) for c in COUNT_COLUMNS])


def cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude as doubles."""
    df = crash_reports(spark, tables_dir)
    return df.select("collision_id", to_double("latitude").alias("latitude"), to_double("longitude").alias("longitude"))


def parse_us_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's MM/dd/yyyy dates as dates."""
    df = crash_reports(spark, tables_dir)
    return df.select("collision_id", "crash_date", us_date("crash_date").alias("parsed_date"))


def parse_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's ISO dates (text before 'T') as dates."""
    df = feed_pages(spark, tables_dir)
    return df.select("collision_id", "crash_date", iso_date("crash_date").alias("parsed_date"))


def crash_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export date and H:mm time joined into a zone-free timestamp."""
    df = crash_reports(spark, tables_dir)
    return df.select(
        "collision_id", "crash_date", "crash_time",
        wall_clock(us_date("crash_date"), "crash_time").alias("crash_timestamp"),
    )


def _stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = crash_reports(spark, tables_dir)
    return df.select("collision_id", wall_clock(us_date("crash_date"), "crash_time").alias("ts"))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day of week (1 Sunday) and hour of each crash timestamp."""
    parts = with_calendar(_stamped(spark, tables_dir), "ts")
    return parts.select("collision_id", "year", "month", "day_of_week", "hour")


def is_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend flag of each crash timestamp; false when unknown."""
    df = _stamped(spark, tables_dir)
    return df.select("collision_id", weekend_flag(F.dayofweek("ts")).alias("is_weekend"))


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day band of each crash timestamp; Night when unknown."""
    df = _stamped(spark, tables_dir)
    return df.select("collision_id", day_band(F.hour("ts")).alias("time_of_day"))


def total_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated injury total (persons plus the three categories) per crash."""
    return typed_counts(crash_reports(spark, tables_dir)).select("collision_id", injuries().alias("total_injuries"))


def total_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated fatality total (persons plus the three categories) per crash."""
    return typed_counts(crash_reports(spark, tables_dir)).select("collision_id", fatalities().alias("total_fatalities"))


def severity_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated severity category per crash."""
    return typed_counts(crash_reports(spark, tables_dir)).select(
        "collision_id", category(injuries(), fatalities()).alias("severity_category")
    )


def severity_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label per crash under the persons-only rule."""
    return typed_counts(crash_reports(spark, tables_dir)).select("collision_id", severity("persons").alias("severity"))


def severity_any_injury(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label per crash when any injured count qualifies."""
    return typed_counts(crash_reports(spark, tables_dir)).select("collision_id", severity("any_injury").alias("severity"))


def severity_any_casualty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label per crash under the final rule over all eight counts."""
    return typed_counts(crash_reports(spark, tables_dir)).select("collision_id", severity("any_casualty").alias("severity"))


def speeding_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when a factor slot is exactly 'Unsafe Speed', else 0."""
    return crash_reports(spark, tables_dir).select("collision_id", speeding().alias("speeding_related"))


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough labels with NULL shown as 'Unknown'."""
    return crash_reports(spark, tables_dir).select("collision_id", fill_label("borough", "Unknown").alias("borough"))


def location_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's location objects as compact JSON text."""
    df = feed_pages(spark, tables_dir)
    return df.select("file_name", "row_no", cleaning.location_json("location").alias("location"))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed columns conformed to the 38 curated columns, in order; the
    derived columns, absent here, become typed NULLs."""
    df = cleaning.cast_columns(feed_pages(spark, tables_dir), COUNT_COLUMNS, "int")
    typed = df.withColumns(
        {
            "collision_id": F.col("collision_id").try_cast("bigint"),
            "crash_date": iso_date("crash_date"),
            "location": cleaning.location_json("location"),
            "latitude": to_double("latitude"),
            "longitude": to_double("longitude"),
        }
    )
    return cleaning.conform(typed)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned export with spaces in its column names made underscores."""
    df = crash_reports(spark, tables_dir)
    spaced = df.toDF(*[c.replace("_", " ").upper() for c in df.columns])
    return cleaning.underscore_names(spaced)


# --- reshaping, sets and aggregates -----------------------------------------------------


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records appended as two batches by name: those fetched on or
    before the stored cursor date and those fetched after it."""
    df = feed_pages(spark, tables_dir)
    cutoff = F.to_date(F.lit(_cursor(spark, tables_dir)))
    early = df.where(F.to_date("fetched_at") <= cutoff)
    late = df.where(F.to_date("fetched_at") > cutoff)
    return cleaning.union_batches([early, late])


def unpivot_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vehicle slot of every crash, with its final-rule label."""
    typed = typed_counts(crash_reports(spark, tables_dir)).withColumn("severity", severity())
    return melt_slots(typed, VEHICLE_COLUMNS, ["collision_id", "severity"], "vehicle_type", "slot")


def unpivot_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per factor slot of every crash."""
    return melt_slots(crash_reports(spark, tables_dir), FACTOR_COLUMNS, ["collision_id"], "factor", "slot")


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct export line."""
    return distinct(crash_reports(spark, tables_dir))


def batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw feed batch after the stored cursor."""
    batch = feed_plans.after_cursor(feed_pages(spark, tables_dir), _cursor(spark, tables_dir))
    return batch.agg(F.count(F.lit(1)).alias("row_count"))


def batch_max_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest crash date of the raw feed batch after the stored cursor."""
    batch = feed_plans.after_cursor(feed_pages(spark, tables_dir), _cursor(spark, tables_dir))
    return batch.agg(F.max(iso_date("crash_date")).alias("max_crash_date"))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per (borough, zip code); NULL is a group."""
    return count_by(crash_reports(spark, tables_dir), ["borough", "zip_code"])


def casualty_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons injured and killed over all export lines; NULLs skipped."""
    return severity_plans.casualty_sums(crash_reports(spark, tables_dir))


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per zip code, most first, ties by zip code with NULL first."""
    return ranked(count_by(crash_reports(spark, tables_dir), ["zip_code"]), ["crashes"], ["zip_code"])


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cross-streets with most crashes."""
    df = crash_reports(spark, tables_dir).dropna(subset=["cross_street_name"])
    return first_k(count_by(df, ["cross_street_name"]), ["crashes"], ["cross_street_name"], 10)


def top_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicle types mentioned most within each final-rule label."""
    typed = typed_counts(crash_reports(spark, tables_dir)).withColumn("severity", severity())
    mentions = melt_slots(typed, VEHICLE_COLUMNS, ["severity"], "vehicle_type").where(
        F.col("vehicle_type") != UNKNOWN_VEHICLE
    )
    counts = count_by(mentions, ["severity", "vehicle_type"], "mentions")
    return first_k_per_group(counts, ["severity"], ["mentions"], ["vehicle_type"], 10).select(
        "severity", "vehicle_type", "mentions", F.col("rank").cast("int").alias("rank")
    )


# --- the feed chain -----------------------------------------------------------------------


def curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records curated to the 38 columns."""
    return cleaning.curate_feed(feed_pages(spark, tables_dir))


def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records dated strictly after the stored cursor."""
    return feed_plans.after_cursor(feed_pages(spark, tables_dir), _cursor(spark, tables_dir))


# --- sinks --------------------------------------------------------------------------------


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated export written to a Parquet folder (replaced) and read back."""
    path = os.path.join(run_folder(spark, "sink_parquet"), "curated")
    write_parquet(cleaning.curate_export(crash_reports(spark, tables_dir)), path)
    return spark.read.schema(CURATED_SCHEMA).parquet(path)


def sink_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned export saved as the managed table crashlens.export_table."""
    save_table(cleaning.clean_export(crash_reports(spark, tables_dir)), "crashlens.export_table")
    return spark.table("crashlens.export_table")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned export written as headed CSV (replaced) and read back."""
    cleaned = cleaning.clean_export(crash_reports(spark, tables_dir))
    path = os.path.join(run_folder(spark, "sink_csv"), "csv")
    write_csv(cleaned, path)
    reader = spark.read.option("header", True).option("multiLine", True)
    return reader.option("escape", '"').option("nullValue", "\u0000").schema(cleaned.schema).csv(path)



# --- reference SQL of the steps ---------------------------------------------------------

_INT_COUNTS = ", ".join(f"{q.sql_int(c)} AS {c}" for c in q.COUNTS)
_TYPED = f"SELECT * REPLACE ({_INT_COUNTS}) FROM crash_reports"
_LOCATED = (
    "SELECT * REPLACE (TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude) "
    "FROM ({src}) WHERE TRY_CAST(latitude AS DOUBLE) IS NOT NULL AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL"
)
_TS = q.sql_timestamp(q.sql_us_date("crash_date"), "crash_time")
_FEED_CURSOR = "(SELECT CAST(last_collision_date AS DATE) FROM load_state)"

DROP_NULL_KEYS_SQL = "SELECT * FROM crash_reports WHERE collision_id IS NOT NULL"
FILTER_LOCATED_SQL = _LOCATED.format(src="SELECT * FROM crash_reports")
FILTER_VALID_LOCATION_SQL = f"SELECT * FROM ({FILTER_LOCATED_SQL}) WHERE NOT (latitude = 0 AND longitude = 0)"
FILTER_NAMED_STREETS_SQL = (
    "SELECT * FROM crash_reports WHERE on_street_name IS NOT NULL AND cross_street_name IS NOT NULL"
)
FILTER_PLACEHOLDERS_SQL = "SELECT * FROM crash_reports WHERE borough IS NOT NULL AND borough <> '0'"
FILTER_SEVERE_SQL = (
    f"SELECT * FROM ({_TYPED}) WHERE {q.sql_severity(typed=True)} IN ('Fatality', 'Serious Injury')"
)
FILTER_VULNERABLE_SQL = f"SELECT * FROM ({_TYPED}) WHERE {q.sql_any([f'{c} > 0' for c in q.VULNERABLE])}"
FILTER_VEHICLE_ONLY_SQL = f"SELECT * FROM ({_TYPED}) WHERE {q.sql_all([f'{c} = 0' for c in q.VULNERABLE])}"
FILTER_FATAL_LOCATED_SQL = (
    f"SELECT * FROM ({_LOCATED.format(src=_TYPED)}) WHERE number_of_persons_killed > 0"
)
CAST_INTEGERS_SQL = f"SELECT {q.sql_int('collision_id')} AS collision_id, {_INT_COUNTS} FROM crash_reports"
CAST_COORDINATES_SQL = (
    "SELECT collision_id, TRY_CAST(latitude AS DOUBLE) AS latitude, "
    "TRY_CAST(longitude AS DOUBLE) AS longitude FROM crash_reports"
)
PARSE_US_DATE_SQL = (
    f"SELECT collision_id, crash_date, {q.sql_us_date('crash_date')} AS parsed_date FROM crash_reports"
)
PARSE_ISO_DATE_SQL = (
    f"SELECT collision_id, crash_date, {q.sql_iso_date('crash_date')} AS parsed_date FROM feed_pages"
)
CRASH_TIMESTAMP_SQL = f"SELECT collision_id, crash_date, crash_time, {_TS} AS crash_timestamp FROM crash_reports"
CALENDAR_PARTS_SQL = f"""
SELECT collision_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       {q.sql_dow('ts')} AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT collision_id, {_TS} AS ts FROM crash_reports)
"""
IS_WEEKEND_SQL = f"""
SELECT collision_id, coalesce({q.sql_dow('ts')} IN (1, 7), false) AS is_weekend
FROM (SELECT collision_id, {_TS} AS ts FROM crash_reports)
"""
TIME_OF_DAY_SQL = f"""
SELECT collision_id, {q.sql_time_of_day('CAST(hour(ts) AS INTEGER)')} AS time_of_day
FROM (SELECT collision_id, {_TS} AS ts FROM crash_reports)
"""
TOTAL_INJURIES_SQL = f"SELECT collision_id, {q.sql_total(q.INJURED)} AS total_injuries FROM crash_reports"
TOTAL_FATALITIES_SQL = f"SELECT collision_id, {q.sql_total(q.KILLED)} AS total_fatalities FROM crash_reports"
SEVERITY_CATEGORY_SQL = (
    f"SELECT collision_id, {q.sql_category(q.sql_total(q.INJURED), q.sql_total(q.KILLED))} "
    "AS severity_category FROM crash_reports"
)
SEVERITY_PERSONS_SQL = f"SELECT collision_id, {q.sql_severity('persons')} AS severity FROM crash_reports"
SEVERITY_ANY_INJURY_SQL = f"SELECT collision_id, {q.sql_severity('any_injury')} AS severity FROM crash_reports"
SEVERITY_ANY_CASUALTY_SQL = f"SELECT collision_id, {q.sql_severity()} AS severity FROM crash_reports"
SPEEDING_FLAG_SQL = f"SELECT collision_id, {q.sql_speeding()} AS speeding_related FROM crash_reports"
FILL_UNKNOWN_SQL = "SELECT collision_id, coalesce(borough, 'Unknown') AS borough FROM crash_reports"
LOCATION_JSON_SQL = (
    "SELECT file_name, row_no, CASE WHEN location IS NULL THEN NULL ELSE "
    "'{\"latitude\":\"' || location.latitude || '\",\"longitude\":\"' || location.longitude || '\"}' END "
    "AS location FROM feed_pages"
)
RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {c.upper()}" for c in [
        "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude", "location",
        "on_street_name", "cross_street_name", "off_street_name", *q.COUNTS, *q.FACTORS, "collision_id", *q.VEHICLES,
    ]
) + " FROM crash_reports"
UNION_BATCHES_SQL = "SELECT * FROM feed_pages"
UNPIVOT_VEHICLES_SQL = f"""
SELECT collision_id, severity, slot, vehicle_type FROM (
  {" UNION ALL ".join(f"SELECT collision_id, {q.sql_severity()} AS severity, {i + 1} AS slot, {v} AS vehicle_type FROM crash_reports" for i, v in enumerate(q.VEHICLES))}
) WHERE vehicle_type IS NOT NULL
"""
UNPIVOT_FACTORS_SQL = f"""
SELECT collision_id, CAST(slot AS INTEGER) AS slot, factor
FROM ({q.sql_slots(q.FACTORS, 'factor')}) WHERE factor IS NOT NULL
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM crash_reports"
BATCH_COUNT_SQL = (
    f"SELECT count(*) AS row_count FROM feed_pages WHERE {q.sql_iso_date('crash_date')} > {_FEED_CURSOR}"
)
BATCH_MAX_DATE_SQL = (
    f"SELECT max({q.sql_iso_date('crash_date')}) AS max_crash_date FROM feed_pages "
    f"WHERE {q.sql_iso_date('crash_date')} > {_FEED_CURSOR}"
)
GROUP_COUNT_SQL = "SELECT borough, zip_code, count(*) AS crashes FROM crash_reports GROUP BY 1, 2"
CASUALTY_SUMS_SQL = (
    f"SELECT CAST(sum({q.sql_int('number_of_persons_injured')}) AS BIGINT) AS injuries, "
    f"CAST(sum({q.sql_int('number_of_persons_killed')}) AS BIGINT) AS fatalities FROM crash_reports"
)
SORT_REPORT_SQL = (
    "SELECT zip_code, count(*) AS crashes FROM crash_reports GROUP BY 1 "
    "ORDER BY crashes DESC, zip_code NULLS FIRST"
)
TOP_K_SQL = (
    "SELECT cross_street_name, count(*) AS crashes FROM crash_reports WHERE cross_street_name IS NOT NULL "
    "GROUP BY 1 ORDER BY crashes DESC, cross_street_name LIMIT 10"
)
TOP_K_PER_GROUP_SQL = f"""
WITH m AS (SELECT severity, vehicle_type FROM ({UNPIVOT_VEHICLES_SQL}) WHERE vehicle_type <> 'UNKNOWN'),
c AS (SELECT severity, vehicle_type, count(*) AS mentions FROM m GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY severity ORDER BY mentions DESC, vehicle_type) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""
CURATE_SQL = CURATE_FEED_SQL
INCREMENTAL_FILTER_SQL = (
    f"SELECT * FROM feed_pages WHERE {q.sql_iso_date('crash_date')} > {_FEED_CURSOR}"
)
SINK_PARQUET_SQL = CURATE_EXPORT_SQL
SINK_TABLE_SQL = CLEAN_EXPORT_SQL
