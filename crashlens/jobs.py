"""Runnable jobs: each reads the stored tables of one folder and returns a report.

Every function takes the session and a *tables folder* (one Parquet dataset per
table, ``<table>.parquet``) and returns a DataFrame. Results never pass through
the driver; only the one-row stored cursor is read there.
Jobs that also write (stage, load, export, checkpoint) put their output under
the session's shared checkpoint folder, see :mod:`crashlens.workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import cleaning
from crashlens.plans import (
    approx,
    audits,
    circumstances,
    combined,
    exports,
    feed,
    history,
    location,
    outlook,
    proximity,
    quarantine,
    severity,
    slots,
    streets,
    temporal,
)
from crashlens.plans import warehouse as curated
from crashlens.schema import CURATED_SCHEMA
from crashlens.streaming import feed_stream
from crashlens.sinks.versioned import VersionedTable
from crashlens.sources.tables import crash_reports, feed_pages, load_state, warehouse
from crashlens.workspace import run_folder


def stored_cursor(spark: SparkSession, tables_dir: str) -> str:
    """The stored load cursor (a one-row table) as yyyy-MM-dd text."""
    return load_state(spark, tables_dir).first()["last_collision_date"]


# --- audits of the raw export -------------------------------------------------


def audit_surplus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of repeated export lines beyond the first."""
    return audits.surplus_rows(crash_reports(spark, tables_dir))


def distinct_crash_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct export line."""
    return audits.distinct_rows(crash_reports(spark, tables_dir))


def audit_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision ids on more than one export line."""
    return audits.duplicate_keys(crash_reports(spark, tables_dir))


def audit_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines missing their id, date or time, one row per missing field."""
    return audits.null_rows(crash_reports(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column NULL, blank, distinct and uncastable counts of the export."""
    return audits.column_profile(crash_reports(spark, tables_dir))


def casualty_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes whose persons count disagrees with its category counts."""
    return audits.casualty_consistency(crash_reports(spark, tables_dir))


def quarantine_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each export line breaks; the lines go to a quarantine folder."""
    folder = run_folder(spark, "quarantine_export_rows")
    return quarantine.quarantine_export(spark, crash_reports(spark, tables_dir), folder)


def clean_export(spark: SparkSession, tables_dir: str, export: DataFrame | None = None) -> DataFrame:
    """The export notebook's job: audit, clean, save as a table and as CSV.

    The duplicate and NULL audits run on the raw rows first and are logged;
    the cleaned rows replace the managed table ``crashlens.export_clean``, which
    stays in the session's warehouse, and a headed CSV folder in this run's folder.
    """
    raw = export or crash_reports(spark, tables_dir)
    return exports.audit_and_export(spark, raw, "crashlens.export_clean", f"{run_folder(spark, 'clean_export')}/csv")


def curate_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export in the 38-column curated shape of the feed."""
    return cleaning.curate_export(crash_reports(spark, tables_dir))


# --- where --------------------------------------------------------------------


def hotspots_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest exact coordinates, the (0, 0) placeholder included."""
    return location.hotspots_raw(crash_reports(spark, tables_dir))


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest exact coordinates without the (0, 0) placeholder."""
    return location.hotspots(crash_reports(spark, tables_dir))


def borough_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per borough label as written."""
    return location.by_borough(crash_reports(spark, tables_dir), clean=False)


def borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per borough without missing or placeholder labels."""
    return location.by_borough(crash_reports(spark, tables_dir))


def top_intersections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest (on-street, cross-street) pairs."""
    return location.top_intersections(crash_reports(spark, tables_dir))


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest on-streets."""
    return location.top_streets(crash_reports(spark, tables_dir))


def borough_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People killed per borough in located fatal crashes."""
    return location.fatalities_by_borough(crash_reports(spark, tables_dir))


def grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 busiest one-kilometre map cells with injuries and deaths."""
    return location.grid_hotspots(crash_reports(spark, tables_dir))


def zip_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes and injured people per zip code."""
    return location.zip_code_counts(crash_reports(spark, tables_dir))


def street_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten deadliest streets, spelling variants counted together."""
    return location.street_fatalities(crash_reports(spark, tables_dir))


def casualty_sums_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, injured and killed per borough label."""
    return location.casualty_sums_by_borough(crash_reports(spark, tables_dir))


def complete_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with each crash's borough, found by its coordinates where it is missing."""
    return proximity.complete_boroughs(crash_reports(spark, tables_dir))


def complete_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with each crash's position, that of its intersection where it is missing."""
    return proximity.complete_coordinates(crash_reports(spark, tables_dir))


def severe_crash_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells with a score of how far severe crashes pile up around them beyond chance."""
    return proximity.severe_crash_clusters(crash_reports(spark, tables_dir))


def secondary_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes within an hour and a kilometre after another one."""
    return proximity.secondary_crashes(crash_reports(spark, tables_dir))


# --- how bad ------------------------------------------------------------------


def severity_counts_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per label under the persons-only rule."""
    return severity.by_severity(crash_reports(spark, tables_dir), "persons")


def severity_counts_any_injury(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per label when any injured count qualifies."""
    return severity.by_severity(crash_reports(spark, tables_dir), "any_injury")


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per label under the final rule over all eight counts."""
    return severity.by_severity(crash_reports(spark, tables_dir))


def crash_severity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crash: the three labels, curated totals and category, speeding flag."""
    return severity.severity_labels(crash_reports(spark, tables_dir))


def vulnerable_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People hurt in crashes that hurt a pedestrian or cyclist."""
    return severity.cohort_casualties(crash_reports(spark, tables_dir), "vulnerable")


def vehicle_only_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People hurt in crashes that hurt no pedestrian or cyclist."""
    return severity.cohort_casualties(crash_reports(spark, tables_dir), "vehicle_only")


def speeding_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths and crashes with and without speeding as a factor."""
    return severity.factor_impact(crash_reports(spark, tables_dir))


def speeding_fatality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per hundred crashes with and without speeding."""
    return severity.factor_impact(crash_reports(spark, tables_dir), rate=True)


def factor_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, casualties and deaths per hundred crashes per factor."""
    return severity.factor_fatality_rates(crash_reports(spark, tables_dir))


def severe_crash_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of up to three circumstances, and how often crashes are severe under them."""
    return circumstances.severe_patterns(crash_reports(spark, tables_dir))


def adjusted_factor_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much deadlier crashes with each factor are than otherwise like ones without it."""
    return circumstances.adjusted_factor_risk(crash_reports(spark, tables_dir))


def severe_crash_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest crashes with the risk of a severe outcome, learned from all earlier ones."""
    return circumstances.severe_risk(crash_reports(spark, tables_dir))


# --- when ---------------------------------------------------------------------


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per hour of day, most first."""
    return temporal.by_period(crash_reports(spark, tables_dir), "hour")


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per calendar month, all years pooled."""
    return temporal.by_period(crash_reports(spark, tables_dir), "month")


def yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per year."""
    return temporal.by_period(crash_reports(spark, tables_dir), "year")


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per day of the week."""
    return temporal.by_period(crash_reports(spark, tables_dir), "day_of_week")


def weekend_weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday crashes, with crashes per day."""
    return temporal.weekend_weekday_counts(crash_reports(spark, tables_dir))


def hour_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7 x 24 day-and-hour crash grid."""
    return temporal.hour_weekday_matrix(crash_reports(spark, tables_dir))


def daily_borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crashes, injured and killed per borough."""
    return temporal.daily_borough_counts(crash_reports(spark, tables_dir))


def rolling_7day_borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling crash totals per borough for every day."""
    return temporal.rolling_7day_borough_counts(crash_reports(spark, tables_dir))


def yearly_borough_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per borough and year with the change from the year before."""
    return temporal.yearly_borough_change(crash_reports(spark, tables_dir))


def monthly_casualty_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, injured, killed and severe crashes per month."""
    return temporal.monthly_casualty_trend(crash_reports(spark, tables_dir))


def casualty_sums_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons injured and killed and the share of severe crashes per year."""
    return temporal.casualty_sums_by_year(crash_reports(spark, tables_dir))


def recent_crash_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crashes each recent day will have once late records are in."""
    return outlook.recent_crash_estimate(feed_pages(spark, tables_dir))


def borough_crash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes to expect in each borough on each day of the month after the learned ones."""
    return outlook.borough_crash_forecast(crash_reports(spark, tables_dir))


# --- vehicles and factors -----------------------------------------------------


def vehicle_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest (vehicle type, label) pairs in severe crashes."""
    return slots.vehicle_severity(crash_reports(spark, tables_dir))


def top_vehicles_injury(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten vehicle types mentioned most in Serious Injury crashes."""
    return slots.top_vehicles(crash_reports(spark, tables_dir), "Serious Injury")


def top_vehicles_fatal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten vehicle types mentioned most in Fatality crashes."""
    return slots.top_vehicles(crash_reports(spark, tables_dir), "Fatality")


def vehicle_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the vehicle slots."""
    return slots.vehicle_mentions(crash_reports(spark, tables_dir))


def factor_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the contributing-factor slots."""
    return slots.factor_mentions(crash_reports(spark, tables_dir))


def top_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five factors mentioned most, placeholders left out."""
    return slots.top_factors(crash_reports(spark, tables_dir))


def common_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten factors mentioned most in crashes with an id."""
    return slots.common_factors(crash_reports(spark, tables_dir))


def top_factors_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three leading factors in each borough."""
    return slots.top_factors_per_borough(crash_reports(spark, tables_dir))


def vehicle_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest first/second vehicle pairs."""
    return slots.vehicle_pair_counts(crash_reports(spark, tables_dir))


def vehicle_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes and share fatal per vehicle type."""
    return slots.vehicle_fatality_rates(crash_reports(spark, tables_dir))


# --- the feed -----------------------------------------------------------------


def curate_feed(spark: SparkSession, tables_dir: str, pages: DataFrame | None = None) -> DataFrame:
    """Landed feed records in the 38-column curated shape."""
    return cleaning.curate_feed(pages or feed_pages(spark, tables_dir))


def extract_after_cursor(spark: SparkSession, tables_dir: str, pages: DataFrame | None = None) -> DataFrame:
    """Raw feed records dated after the stored cursor, as one batch."""
    cursor = stored_cursor(spark, tables_dir)
    return feed.records(feed.after_cursor(pages or feed_pages(spark, tables_dir), cursor))


def batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and latest date of the batch after the cursor, and the next cursor."""
    cursor = stored_cursor(spark, tables_dir)
    return feed.batch_stats(feed.after_cursor(feed_pages(spark, tables_dir), cursor), cursor)


def feed_resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes the feed delivered more than once."""
    return feed.resent_records(feed_pages(spark, tables_dir))


def missed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records the date cursor will never load."""
    cursor = stored_cursor(spark, tables_dir)
    return feed.missed_late_rows(feed_pages(spark, tables_dir), cursor, warehouse(spark, tables_dir))


def feed_absent_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files in which a field is missing on every record."""
    return feed.absent_keys(feed_pages(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each feed record breaks; the records go to a quarantine folder."""
    folder = run_folder(spark, "quarantine_feed_rows")
    return quarantine.quarantine_feed(spark, feed_pages(spark, tables_dir), folder)


def crash_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each crash the feed delivered, with the time it was current."""
    table = VersionedTable(spark, run_folder(spark, "crash_version_history"))
    history.record_versions(table, feed_pages(spark, tables_dir))
    return history.history(table)


# --- the loaded warehouse -----------------------------------------------------


def warehouse_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids loaded more than once, and whether their copies are identical."""
    return curated.duplicate_ids(warehouse(spark, tables_dir))


def curated_time_of_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes and casualties per time-of-day band in the warehouse."""
    return curated.time_of_day_counts(warehouse(spark, tables_dir))


def curated_severity_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per borough and severity category in the warehouse."""
    return curated.severity_by_borough(warehouse(spark, tables_dir))


def curated_weekend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday crashes and casualties in the warehouse."""
    return curated.weekend_counts(warehouse(spark, tables_dir))


def curated_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crash date: crashes, casualties and Severe crashes in the warehouse."""
    return curated.daily_summary(warehouse(spark, tables_dir))


def cursor_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cursor against what the warehouse holds."""
    return curated.cursor_consistency(warehouse(spark, tables_dir), stored_cursor(spark, tables_dir))


def curated_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows whose derived columns break the curation rules."""
    return curated.rule_violations(warehouse(spark, tables_dir))


def warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crashes are current, outdated, missed or still to come, and which columns differ."""
    newest = feed.latest_versions(feed_pages(spark, tables_dir))
    return curated.reconciliation(warehouse(spark, tables_dir), newest, stored_cursor(spark, tables_dir))


def warehouse_year_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the warehouse partitioned by year; rows per partition."""
    folder = run_folder(spark, "warehouse_year_partitions")
    return exports.partition_by_year(warehouse(spark, tables_dir), folder)


# --- the feed as a stream -------------------------------------------------------
# Without a stream of landed files the stored feed table stands in for one: it is
# read as a single landed file and processed until nothing is left.


def _landed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.read_landed(spark, tables_dir, fmt="parquet", file_glob="feed_pages.parquet")


def incremental_stream_load(spark: SparkSession, tables_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """Curate every landed feed file not yet processed into a Parquet target."""
    run = run_folder(spark, "incremental_stream_load")
    feed_stream.load_available(landed or _landed_feed(spark, tables_dir), f"{run}/target", f"{run}/checkpoint")
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{run}/target")


def stream_latest_versions(spark: SparkSession, tables_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """The newest version of every crash, kept by a checkpointed stream."""
    run = run_folder(spark, "stream_latest_versions")
    table = VersionedTable(spark, f"{run}/table")
    feed_stream.keep_latest_versions(landed or _landed_feed(spark, tables_dir), table, f"{run}/checkpoint")
    return table.read(feed_stream.VERSIONS_SCHEMA)


def stream_daily_borough_counts(spark: SparkSession, tables_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """Running counts per crash date and borough over newest versions."""
    run = run_folder(spark, "stream_daily_borough_counts")
    table = VersionedTable(spark, f"{run}/table")
    feed_stream.keep_daily_borough_counts(landed or _landed_feed(spark, tables_dir), table, f"{run}/checkpoint")
    return table.read(feed_stream.COUNTS_SCHEMA)


def stream_late_arrivals(spark: SparkSession, tables_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """Feed records that landed more than a week after their crash date."""
    run = run_folder(spark, "stream_late_arrivals")
    feed_stream.keep_late_arrivals(landed or _landed_feed(spark, tables_dir), f"{run}/late", f"{run}/checkpoint")
    return spark.read.schema(feed_stream.LATE_SCHEMA).parquet(f"{run}/late")


def stream_fetch_day_summary(spark: SparkSession, tables_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """Files, records, missing ids and late records per fetch day."""
    run = run_folder(spark, "stream_fetch_day_summary")
    feed_stream.keep_fetch_day_stats(landed or _landed_feed(spark, tables_dir), f"{run}/stats", f"{run}/checkpoint")
    return feed_stream.fetch_day_summary(spark, f"{run}/stats")


# --- estimates and networks -------------------------------------------------------


def approx_distinct_crashes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct crash ids per month of the export."""
    return approx.distinct_crashes_per_month(crash_reports(spark, tables_dir))


def approx_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest on-streets in one pass."""
    return approx.top_streets(crash_reports(spark, tables_dir))


def approx_crash_minute_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the minute of day of crashes."""
    return approx.crash_minute_quantiles(crash_reports(spark, tables_dir))


def street_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets grouped into networks linked by crash intersections."""
    return streets.street_network_components(crash_reports(spark, tables_dir))


# --- across inputs and by severity share -------------------------------------------


def all_curated_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated export and the newest feed versions as one crash table."""
    return combined.all_curated_crashes(crash_reports(spark, tables_dir), feed_pages(spark, tables_dir))


def borough_severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe and fatal shares of crashes per borough."""
    return combined.borough_severity_share(crash_reports(spark, tables_dir))


def hourly_severity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, severe and fatal crashes per hour of day."""
    return combined.hourly_severity_profile(crash_reports(spark, tables_dir))


def feed_amendment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that changed between a re-sent crash's first and newest delivery."""
    return feed.amendment_changes(feed_pages(spark, tables_dir))
