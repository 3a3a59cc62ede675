"""Feed, warehouse and export-curation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import audits, exports, feed, history, warehouse
from crashlens.streaming import feed_stream as fs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.curate_feed, feed.CURATE_FEED_SQL, False),
    (jobs.extract_after_cursor, feed.EXTRACT_AFTER_CURSOR_SQL, False),
    (jobs.batch_stats, feed.BATCH_STATS_SQL, False),
    (jobs.feed_resent_records, feed.FEED_RESENT_RECORDS_SQL, False),
    (jobs.feed_amendment_changes, feed.FEED_AMENDMENT_CHANGES_SQL, False),
    (jobs.missed_late_rows, feed.MISSED_LATE_ROWS_SQL, False),
    (jobs.feed_absent_keys, feed.FEED_ABSENT_KEYS_SQL, False),
    (jobs.quarantine_feed_rows, feed.QUARANTINE_FEED_ROWS_SQL, False),
    (jobs.crash_version_history, history.CRASH_VERSION_HISTORY_SQL, False),
    (jobs.warehouse_reconciliation, warehouse.WAREHOUSE_RECONCILIATION_SQL, False),
    (jobs.warehouse_duplicate_ids, warehouse.WAREHOUSE_DUPLICATE_IDS_SQL, False),
    (jobs.curated_time_of_day_counts, warehouse.CURATED_TIME_OF_DAY_COUNTS_SQL, False),
    (jobs.curated_severity_by_borough, warehouse.CURATED_SEVERITY_BY_BOROUGH_SQL, False),
    (jobs.curated_weekend_counts, warehouse.CURATED_WEEKEND_COUNTS_SQL, False),
    (jobs.curated_daily_summary, warehouse.CURATED_DAILY_SUMMARY_SQL, False),
    (jobs.cursor_consistency, warehouse.CURSOR_CONSISTENCY_SQL, False),
    (jobs.curated_rule_violations, warehouse.CURATED_RULE_VIOLATIONS_SQL, False),
    (jobs.warehouse_year_partitions, exports.WAREHOUSE_YEAR_PARTITIONS_SQL, False),
    (jobs.curate_export, exports.CURATE_EXPORT_SQL, False),
    (jobs.clean_export, exports.CLEAN_EXPORT_SQL, False),
    (jobs.quarantine_export_rows, audits.QUARANTINE_EXPORT_ROWS_SQL, False),
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, con, job, sql, ordered):
    assert_same(job(spark, tables_dir), con, sql, ordered)


STREAM_CASES = [
    (jobs.incremental_stream_load, fs.INCREMENTAL_STREAM_LOAD_SQL),
    (jobs.stream_latest_versions, fs.STREAM_LATEST_VERSIONS_SQL),
    (jobs.stream_daily_borough_counts, fs.STREAM_DAILY_BOROUGH_COUNTS_SQL),
    (jobs.stream_late_arrivals, fs.STREAM_LATE_ARRIVALS_SQL),
    (jobs.stream_fetch_day_summary, fs.STREAM_FETCH_DAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_final_state_matches_reference_sql(spark, tables_dir, con, job, sql):
    assert_same(job(spark, tables_dir), con, sql)
