"""The version history, the merge and the reconciliation, on feed rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.plans import feed, history, warehouse
from crashlens.schema import COUNT_COLUMNS, CURATED_COLUMNS, CURATED_SCHEMA, FEED_SCHEMA
from crashlens.sinks.versioned import VersionedTable
from crashlens.sources.tables import feed_pages
from crashlens.sources.tables import warehouse as stored_warehouse
from tests.oracle import assert_same, duck


def delivered(spark, *rows):
    """Feed rows (day, row number, id, persons injured, more fields)."""
    out = []
    for day, row_no, crash, injured, *more in rows:
        values = dict.fromkeys(COUNT_COLUMNS, "0") | {
            "file_name": f"landing/{day:02}.json", "page_no": 0, "row_no": row_no, "fetched_at": dt.datetime(2024, 8, day),
            "collision_id": crash, "crash_date": "2024-08-01T00:00:00.000", "crash_time": "9:05", "number_of_persons_injured": injured,
        }
        out.append(tuple((values | dict(*more)).get(c) for c in FEED_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, FEED_SCHEMA)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


ROWS = [
    (1, 0, "7", "1"), (1, 1, "7", "1"), (2, 0, "7", "2"), (2, 1, "7", "1"), (3, 0, "7", "1"), (4, 0, "7", None),
    (1, 2, "8", "0"), (3, 1, "8", "0"), (2, 2, "9x", "0"), (2, 3, None, "0"), (4, 1, "10", "5"),
]


def test_every_change_is_a_version_and_a_return_too(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/history")
    history.record_versions(table, delivered(spark, *ROWS))
    day = lambda d: dt.datetime(2024, 8, d)
    got = history.history(table).select("collision_id", "version", "number_of_persons_injured", "valid_from", "valid_to")
    assert multiset(got) == sorted(
        [
            (7, 1, 1, day(1), day(2)), (7, 2, 2, day(2), day(2)), (7, 3, 1, day(2), day(4)), (7, 4, None, day(4), None),
            (8, 1, 0, day(1), None), (10, 1, 5, day(4), None),
        ],
        key=repr,
    )


def test_day_by_day_equals_all_at_once_and_a_rerun_changes_nothing(spark, scratch_dir):
    rows = delivered(spark, *ROWS)
    once, daily = (VersionedTable(spark, f"{scratch_dir}/{name}") for name in ("once", "daily"))
    history.record_versions(once, rows)
    for day in (1, 2, 3, 4):
        history.record_versions(daily, rows.where(F.dayofmonth("fetched_at") == day))
    want = multiset(history.history(once))
    assert multiset(history.history(daily)) == want
    history.record_versions(daily, rows)
    assert multiset(history.history(daily)) == want


def test_stored_feed_in_parts_equals_the_newest_versions(spark, tables_dir, scratch_dir):
    rows, table = feed_pages(spark, tables_dir), VersionedTable(spark, f"{scratch_dir}/parts")
    for until in ("2024-09-01", "2024-12-01"):
        history.record_versions(table, rows.where(F.col("fetched_at") < until))
    assert_same(history.history(table), duck(tables_dir), history.CRASH_VERSION_HISTORY_SQL)
    current = history.history(table).where("valid_to IS NULL").select(*CURATED_COLUMNS)
    assert multiset(current) == multiset(feed.latest_versions(rows))


def test_a_failed_change_leaves_the_old_rows(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    schema = spark.range(1).schema
    assert table.read(schema).count() == 0
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="midway"):
        table.replace(spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("midway")).cast("long")).otherwise(F.col("id"))))
    assert multiset(table.read(schema)) == [(0,), (1,), (2,)]
    table.replace(table.read(schema).where("id > 0"))
    table.change(append={"rows": spark.range(5, 6)})
    assert multiset(VersionedTable(spark, f"{scratch_dir}/table").read(schema)) == [(1,), (2,), (5,)]


def test_merge_replaces_an_existing_target(spark, tables_dir, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/target")
    table.replace(stored_warehouse(spark, tables_dir))
    for run in ("first", "again"):
        feed.merge_feed(table, feed_pages(spark, tables_dir), f"{scratch_dir}/{run}")
        assert_same(table.read(CURATED_SCHEMA), duck(tables_dir), feed.FEED_UPSERT_MERGE_SQL)


def test_five_ways_in_which_table_and_feed_agree_or_not(spark):
    rows = delivered(
        spark, (1, 0, "1", "1"), (1, 1, "2", "1"), (2, 0, "2", "2"), (1, 2, "3", "1", {"crash_date": "2024-08-09T00"}),
        (1, 3, "4", "1"), (1, 4, "5", "1", {"crash_date": None}), (1, 5, "7", None),
    )
    newest = feed.latest_versions(rows)
    old = feed.latest_versions(rows.where("collision_id IN ('1', '2', '7') AND row_no > 0 OR collision_id = '1'").where("fetched_at < '2024-08-02'"))
    loaded = old.unionByName(old).unionByName(newest.where("collision_id = 1").withColumn("collision_id", F.lit(6).cast("long")))
    loaded = loaded.unionByName(old.limit(1).withColumn("collision_id", F.lit(None).cast("long")))
    got = warehouse.reconciliation(loaded, newest, "2024-08-05").orderBy("collision_id").collect()
    changed = ["total_injuries", "severity_category", "number_of_persons_injured"]
    assert [tuple(r) for r in got] == [
        (1, "current", 2, []), (2, "outdated", 2, changed[:1] + changed[2:]), (3, "pending", 0, []), (4, "missed", 0, []),
        (5, "missed", 0, []), (6, "warehouse_only", 1, []), (7, "current", 2, []),
    ]
