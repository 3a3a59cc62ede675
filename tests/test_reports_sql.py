"""Each report against the reference SQL kept beside it, over the test tables."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import audits, circumstances, combined, location, outlook, proximity, severity, slots, temporal
from tests.oracle import assert_same, duck

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.audit_surplus_rows, audits.AUDIT_SURPLUS_ROWS_SQL, False),
    (jobs.distinct_crash_rows, audits.DISTINCT_CRASH_ROWS_SQL, False),
    (jobs.audit_duplicate_keys, audits.AUDIT_DUPLICATE_KEYS_SQL, False),
    (jobs.audit_null_rows, audits.AUDIT_NULL_ROWS_SQL, False),
    (jobs.column_quality_profile, audits.COLUMN_QUALITY_PROFILE_SQL, False),
    (jobs.casualty_consistency_audit, audits.CASUALTY_CONSISTENCY_AUDIT_SQL, False),
    (jobs.hotspots_raw, location.HOTSPOTS_RAW_SQL, True),
    (jobs.hotspots, location.HOTSPOTS_SQL, True),
    (jobs.borough_counts_raw, location.BOROUGH_COUNTS_RAW_SQL, True),
    (jobs.borough_counts, location.BOROUGH_COUNTS_SQL, True),
    (jobs.top_intersections, location.TOP_INTERSECTIONS_SQL, True),
    (jobs.top_streets, location.TOP_STREETS_SQL, True),
    (jobs.borough_fatalities, location.BOROUGH_FATALITIES_SQL, True),
    (jobs.grid_hotspots, location.GRID_HOTSPOTS_SQL, True),
    (jobs.zip_code_counts, location.ZIP_CODE_COUNTS_SQL, False),
    (jobs.street_fatalities, location.STREET_FATALITIES_SQL, True),
    (jobs.casualty_sums_by_borough, location.CASUALTY_SUMS_BY_BOROUGH_SQL, False),
    (jobs.severity_counts_persons, severity.SEVERITY_COUNTS_PERSONS_SQL, True),
    (jobs.severity_counts_any_injury, severity.SEVERITY_COUNTS_ANY_INJURY_SQL, True),
    (jobs.severity_counts, severity.SEVERITY_COUNTS_SQL, True),
    (jobs.crash_severity_labels, severity.CRASH_SEVERITY_LABELS_SQL, False),
    (jobs.vulnerable_casualties, severity.VULNERABLE_CASUALTIES_SQL, False),
    (jobs.vehicle_only_casualties, severity.VEHICLE_ONLY_CASUALTIES_SQL, False),
    (jobs.speeding_fatalities, severity.SPEEDING_FATALITIES_SQL, True),
    (jobs.speeding_fatality_rate, severity.SPEEDING_FATALITY_RATE_SQL, True),
    (jobs.factor_fatality_rates, severity.FACTOR_FATALITY_RATES_SQL, False),
    (jobs.hourly_counts, temporal.HOURLY_COUNTS_SQL, True),
    (jobs.monthly_counts, temporal.MONTHLY_COUNTS_SQL, True),
    (jobs.yearly_counts, temporal.YEARLY_COUNTS_SQL, True),
    (jobs.weekday_counts, temporal.WEEKDAY_COUNTS_SQL, True),
    (jobs.weekend_weekday_counts, temporal.WEEKEND_WEEKDAY_COUNTS_SQL, False),
    (jobs.hour_weekday_matrix, temporal.HOUR_WEEKDAY_MATRIX_SQL, True),
    (jobs.daily_borough_counts, temporal.DAILY_BOROUGH_COUNTS_SQL, False),
    (jobs.rolling_7day_borough_counts, temporal.ROLLING_7DAY_BOROUGH_COUNTS_SQL, False),
    (jobs.yearly_borough_change, temporal.YEARLY_BOROUGH_CHANGE_SQL, False),
    (jobs.monthly_casualty_trend, temporal.MONTHLY_CASUALTY_TREND_SQL, False),
    (jobs.casualty_sums_by_year, temporal.CASUALTY_SUMS_BY_YEAR_SQL, False),
    (jobs.vehicle_severity, slots.VEHICLE_SEVERITY_SQL, True),
    (jobs.top_vehicles_injury, slots.TOP_VEHICLES_INJURY_SQL, True),
    (jobs.top_vehicles_fatal, slots.TOP_VEHICLES_FATAL_SQL, True),
    (jobs.vehicle_mentions, slots.VEHICLE_MENTIONS_SQL, False),
    (jobs.factor_mentions, slots.FACTOR_MENTIONS_SQL, False),
    (jobs.top_factors, slots.TOP_FACTORS_SQL, True),
    (jobs.common_factors, slots.COMMON_FACTORS_SQL, True),
    (jobs.top_factors_per_borough, slots.TOP_FACTORS_PER_BOROUGH_SQL, False),
    (jobs.vehicle_pair_counts, slots.VEHICLE_PAIR_COUNTS_SQL, True),
    (jobs.vehicle_fatality_rates, slots.VEHICLE_FATALITY_RATES_SQL, False),
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables_dir, con, job, sql, ordered):
    assert_same(job(spark, tables_dir), con, sql, ordered)


ADDED = [
    (jobs.complete_boroughs, proximity.COMPLETE_BOROUGHS_SQL, False),
    (jobs.complete_coordinates, proximity.COMPLETE_COORDINATES_SQL, False),
    (jobs.severe_crash_clusters, proximity.SEVERE_CRASH_CLUSTERS_SQL, False),
    (jobs.adjusted_factor_risk, circumstances.ADJUSTED_FACTOR_RISK_SQL, False),
    (jobs.recent_crash_estimate, outlook.RECENT_CRASH_ESTIMATE_SQL, False),
    (jobs.secondary_crashes, proximity.SECONDARY_CRASHES_SQL, False),
    (jobs.severe_crash_patterns, circumstances.SEVERE_CRASH_PATTERNS_SQL, False),
    (jobs.all_curated_crashes, combined.ALL_CURATED_CRASHES_SQL, False),
    (jobs.borough_severity_share, combined.BOROUGH_SEVERITY_SHARE_SQL, True),
    (jobs.hourly_severity_profile, combined.HOURLY_SEVERITY_PROFILE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_added_report_matches_reference_sql(spark, tables_dir, con, job, sql, ordered):
    assert_same(job(spark, tables_dir), con, sql, ordered)
