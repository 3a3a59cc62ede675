"""Laws the jobs promise, checked over the test tables and round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators.cleaning import clean_export
from crashlens.plans import exports, feed
from crashlens.sinks.writers import save_table, write_csv
from crashlens.sources.tables import crash_reports, feed_pages, warehouse


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_distinct_plus_surplus_is_the_input(spark, tables_dir):
    total = crash_reports(spark, tables_dir).count()
    distinct = jobs.distinct_crash_rows(spark, tables_dir).count()
    surplus = jobs.audit_surplus_rows(spark, tables_dir).count()
    assert distinct + surplus == total


def test_merging_the_same_feed_again_changes_nothing(spark, tables_dir):
    records = feed_pages(spark, tables_dir)
    once = feed.merge_into(warehouse(spark, tables_dir), records).cache()
    twice = feed.merge_into(once, records)
    assert multiset(once) == multiset(twice)
    keyed = once.where(F.col("collision_id").isNotNull())
    assert keyed.count() == keyed.select("collision_id").distinct().count()


def test_year_layout_reads_back_the_same_rows(spark, tables_dir, scratch_dir):
    loaded = warehouse(spark, tables_dir)
    folder = os.path.join(scratch_dir, "by_year")
    counts = {r.year: r.row_count for r in exports.partition_by_year(loaded, folder).collect()}
    back = spark.read.schema(loaded.schema).parquet(folder).select(*loaded.columns)
    assert multiset(back) == multiset(loaded)
    assert sum(counts.values()) == loaded.count()
    assert None in counts or loaded.where("year IS NULL").count() == 0


def test_extract_and_stats_agree(spark, tables_dir):
    batch = jobs.extract_after_cursor(spark, tables_dir)
    stats = jobs.batch_stats(spark, tables_dir).first()
    assert stats.row_count == batch.count()
    assert stats.next_cursor == stats.max_crash_date.isoformat()


def test_cleaned_export_round_trips_through_table_and_csv(spark, tables_dir, scratch_dir):
    cleaned = clean_export(crash_reports(spark, tables_dir)).limit(500).cache()
    save_table(cleaned, "roundtrip.export_clean")
    assert multiset(spark.table("roundtrip.export_clean")) == multiset(cleaned)
    path = os.path.join(scratch_dir, "csv")
    write_csv(cleaned, path)
    back = spark.read.option("header", True).schema(cleaned.schema).csv(path)
    assert back.count() == cleaned.count()
    assert back.columns == cleaned.columns


def test_stream_jobs_equal_their_batch_counterparts(spark, tables_dir):
    streamed = jobs.stream_latest_versions(spark, tables_dir).drop("fetched_at")
    batch = feed.latest_versions(feed_pages(spark, tables_dir))
    assert multiset(streamed) == multiset(batch)
