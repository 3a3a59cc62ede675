"""Plan checks: what Spark will run for the reports, read from explain()."""

from __future__ import annotations

import contextlib
import io
import inspect
import re

import pytest

from crashlens import jobs

# Jobs that write before returning are left out: explaining them would run them.
WRITING = {
    "quarantine_export_rows", "quarantine_feed_rows", "clean_export", "crash_version_history",
    "warehouse_year_partitions", "incremental_stream_load", "stream_latest_versions",
    "stream_daily_borough_counts", "stream_late_arrivals", "stream_fetch_day_summary",
    "street_network_components", "severe_crash_patterns", "severe_crash_risk",
}
REPORTS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame",)
    and name not in WRITING
)
SLOT_REPORTS = [
    "vehicle_severity", "top_vehicles_injury", "top_vehicles_fatal", "vehicle_mentions",
    "factor_mentions", "top_factors", "common_factors", "top_factors_per_borough",
    "factor_fatality_rates", "vehicle_fatality_rates",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_and_no_cartesian_product(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


@pytest.mark.parametrize("name", SLOT_REPORTS)
def test_slot_reports_scan_the_export_once(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    scans = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1, plan


def test_export_reports_read_only_the_columns_they_need(spark, tables_dir):
    plan = plan_of(jobs.borough_counts(spark, tables_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all(line.count(":string") == 1 for line in read_schema)
    assert "PushedFilters: [IsNotNull(borough), Not(EqualTo(borough,0))]" in plan


def test_cursor_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_of(jobs.extract_after_cursor(spark, tables_dir))
    assert "GreaterThanOrEqual(crash_date," in plan


def test_aggregations_are_partial_before_the_shuffle(spark, tables_dir):
    plan = plan_of(jobs.top_streets(spark, tables_dir))
    assert "partial_count" in plan
