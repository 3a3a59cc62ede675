"""Sources, the daily load and the stream load, over small tables built here.

All crash records in this file are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from crashlens.operators.cleaning import curate_feed
from crashlens.plans.loads import CursorStore, daily_load, days_before, id_ranges
from crashlens.schema import CURATED_COLUMNS, CURATED_SCHEMA, FEED_RECORD_COLUMNS, FEED_SCHEMA, RAW_SCHEMA
from crashlens.sinks.versioned import VersionedTable
from crashlens.sinks import writers
from crashlens.sinks.writers import write_csv, write_parquet
from crashlens.sources import feed_api, read_export_csv, read_feed_pages
from crashlens.streaming import feed_stream


def record(cid, date, time="10:30", **extra):
    base = {
        "collision_id": cid,
        "crash_date": f"{date}T00:00:00.000" if date else None,
        "crash_time": time,
        "borough": "QUEENS",
        "latitude": "40.7",
        "longitude": "-73.9",
        "location": {"latitude": "40.7", "longitude": "-73.9"},
        "number_of_persons_injured": "1",
        "number_of_persons_killed": "0",
        "number_of_pedestrians_injured": "0",
        "number_of_pedestrians_killed": "0",
        "number_of_cyclist_injured": "0",
        "number_of_cyclist_killed": "0",
        "number_of_motorist_injured": "1",
        "number_of_motorist_killed": "0",
        "contributing_factor_vehicle_1": "Unsafe Speed",
        "vehicle_type_code1": "Sedan",
        "vehicle_type_code_5": "Bike",
    }
    base.update(extra)
    return base


def write_pages(folder, pages):
    os.makedirs(folder, exist_ok=True)
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i:05d}.json"), "w") as handle:
            json.dump(page, handle, indent=1)


def feed_frame(spark, records, fetched="2024-09-02 01:00:00", file_name="landing/p0.json"):
    rows = []
    for i, r in enumerate(records):
        loc = r.get("location")
        vals = [r.get(c) if c != "location" else (None if loc is None else (loc["latitude"], loc["longitude"]))
                for c in FEED_RECORD_COLUMNS]
        rows.append((file_name, 0, i, None, *vals))
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    return df.withColumn("fetched_at", F.to_timestamp_ntz(F.lit(fetched)))


def test_paged_source_reads_one_partition_per_page(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pages")
    page2 = [record("3", "2024-09-03")]
    del page2[0]["vehicle_type_code_5"]
    write_pages(folder, [[record("1", "2024-09-01"), record("2", "2024-09-02")], page2, []])
    feed_api.register(spark)
    df = spark.read.format("crash_feed").option("transport", "folder").option("url", folder).load()
    assert df.rdd.getNumPartitions() == 3
    rows = sorted(df.select("collision_id", "page_no", "row_no", "vehicle_type_code_5").collect())
    assert [tuple(r) for r in rows] == [("1", 0, 0, "Bike"), ("2", 0, 1, "Bike"), ("3", 1, 0, None)]


def test_paged_source_filters_after_cursor_and_fails_on_a_bad_page(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pages")
    write_pages(folder, [[record("1", "2024-08-31"), record("2", "2024-09-01")]])
    feed_api.register(spark)
    reader = spark.read.format("crash_feed").option("transport", "folder").option("url", folder)
    assert [r.collision_id for r in reader.option("after", "2024-08-31").load().collect()] == ["2"]
    with open(os.path.join(folder, "page-00001.json"), "w") as handle:
        handle.write("[{not json")  # deliberately corrupted page, made up for the test
    with pytest.raises(Exception):
        reader.load().collect()


def test_export_csv_keeps_a_quoted_line_break_in_one_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    header = ",".join(c.upper().replace("_", " ") for c in
                      ["crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude", "location",
                       "on_street_name", "cross_street_name", "off_street_name"]) + "," + ",".join(["X"] * 19)
    fields = ["09/01/2024", "2:30", "", "", "40.7", "-73.9", '"(40.7, -73.9)"', "", "",
              '"12   MAIN\nSTREET"'] + ["0"] * 8 + [""] * 5 + ["77"] + [""] * 5
    with open(path, "w") as handle:
        handle.write(header + "\n" + ",".join(fields) + "\n")
    df = read_export_csv(spark, path)
    rows = df.collect()
    assert len(rows) == 1
    assert rows[0]["off_street_name"] == "12   MAIN\nSTREET"
    assert rows[0]["borough"] is None and rows[0]["location"] == "(40.7, -73.9)"
    assert rows[0]["collision_id"] == "77"


def test_json_pages_with_an_absent_key_curate_to_38_columns(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    page = [record("5", "2024-09-01")]
    del page[0]["vehicle_type_code_5"]
    write_pages(folder, [page])
    curated = curate_feed(read_feed_pages(spark, folder))
    assert curated.columns == CURATED_COLUMNS
    row = curated.first()
    assert row["vehicle_type_code_5"] is None
    assert row["location"] == '{"latitude":"40.7","longitude":"-73.9"}'
    assert row["total_injuries"] == 2 and row["severity_category"] == "Moderate"


def _target(spark, scratch_dir, cursor_value, loaded=()):
    target = os.path.join(scratch_dir, "target")
    write_parquet(spark.createDataFrame(list(loaded), CURATED_SCHEMA), target)
    cursor = CursorStore(spark, os.path.join(scratch_dir, "cursor"))
    cursor.write(cursor_value)
    return target, cursor


def test_daily_load_skips_the_cursor_day_and_reruns_add_nothing(spark, scratch_dir):
    feed = feed_frame(spark, [record("1", "2024-08-31"), record("2", "2024-09-01"), record(None, "2024-09-02")])
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    first = daily_load(spark, feed, cursor, target, os.path.join(scratch_dir, "stage1"))
    assert first.batch_rows == 2 and first.cursor_after == "2024-09-02"
    assert [r.collision_id for r in spark.read.parquet(target).collect()] == [2]
    assert cursor.read() == "2024-09-02"
    again = CursorStore(spark, os.path.join(scratch_dir, "cursor_again"))
    again.write("2024-08-31")
    second = daily_load(spark, feed, again, target, os.path.join(scratch_dir, "stage2"))
    assert spark.read.parquet(second.staged_path).count() == 0
    assert spark.read.parquet(target).count() == 1


def test_daily_load_lookback_loads_the_cursor_day(spark, scratch_dir):
    feed = feed_frame(spark, [record("1", "2024-08-31")])
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    result = daily_load(spark, feed, cursor, target, os.path.join(scratch_dir, "stage"), lookback_days=1)
    assert result.batch_rows == 1
    assert [r.collision_id for r in spark.read.parquet(target).collect()] == [1]
    assert cursor.read() == "2024-08-31"


def test_daily_load_with_an_empty_batch_writes_nothing(spark, scratch_dir):
    feed = feed_frame(spark, [record("1", "2024-08-30")])
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    result = daily_load(spark, feed, cursor, target, os.path.join(scratch_dir, "stage"))
    assert result.batch_rows == 0 and result.staged_path is None
    landed = daily_load(spark, feed, cursor, target, os.path.join(scratch_dir, "stage"), landing_path=os.path.join(scratch_dir, "extract"))
    assert landed.batch_rows == 0
    assert not {"stage", "extract"} & set(os.listdir(scratch_dir))
    assert cursor.read() == "2024-08-31"


def test_failed_append_leaves_the_cursor_unchanged(spark, scratch_dir):
    feed = feed_frame(spark, [record("1", "2024-09-01")])
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    bad_target = os.path.join(scratch_dir, "not_a_table")
    with open(bad_target, "w") as handle:
        handle.write("a plain file where the table should be")
    with pytest.raises(Exception):
        daily_load(spark, feed, cursor, bad_target, os.path.join(scratch_dir, "stage"))
    assert cursor.read() == "2024-08-31"


def test_stream_restart_processes_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)

    def land(name, records):
        stamped = [dict(r, file_name=name, page_no=0, row_no=i, fetched_at="2024-09-02T01:00:00")
                   for i, r in enumerate(records)]
        with open(os.path.join(landing, name), "w") as handle:
            json.dump(stamped, handle)

    land("a.json", [record("1", "2024-09-01"), record(None, "2024-09-01")])
    land("b.json", [record("2", "2024-09-01")])
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    feed_stream.load_available(feed_stream.read_landed(spark, landing, max_files_per_trigger=1), target, ckpt)
    assert sorted(r.collision_id for r in spark.read.parquet(target).collect()) == [1, 2]
    land("c.json", [record("3", "2024-09-02"), record("1", "2024-09-01")])
    feed_stream.load_available(feed_stream.read_landed(spark, landing, max_files_per_trigger=1), target, ckpt)
    assert sorted(r.collision_id for r in spark.read.parquet(target).collect()) == [1, 1, 2, 3]


def test_stream_counts_follow_amended_versions(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)

    def land(name, fetched, records):
        stamped = [dict(r, file_name=name, page_no=0, row_no=i, fetched_at=fetched) for i, r in enumerate(records)]
        with open(os.path.join(landing, name), "w") as handle:
            json.dump(stamped, handle)

    land("a.json", "2024-09-02T01:00:00", [record("1", "2024-09-01"), record("2", "2024-09-01")])
    table, ckpt = VersionedTable(spark, os.path.join(scratch_dir, "counts")), os.path.join(scratch_dir, "ckpt")
    feed_stream.keep_daily_borough_counts(feed_stream.read_landed(spark, landing), table, ckpt)
    land("b.json", "2024-09-03T01:00:00", [record("1", "2024-09-01", number_of_persons_injured="4", borough="BRONX")])
    feed_stream.keep_daily_borough_counts(feed_stream.read_landed(spark, landing), table, ckpt)
    got = {(r.borough, r.crashes, r.injured) for r in table.read(feed_stream.COUNTS_SCHEMA).collect()}
    assert got == {("QUEENS", 1, 1), ("BRONX", 1, 4)}


def test_jobs_that_write_nothing_read_back_empty(spark, scratch_dir):
    from crashlens.plans.quarantine import quarantine_feed

    clean = feed_frame(spark, [record("1", "2024-09-01")])
    assert quarantine_feed(spark, clean, os.path.join(scratch_dir, "q")).count() == 0
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    stamped = [dict(record("1", "2024-09-01"), file_name="a.json", page_no=0, row_no=0,
                    fetched_at="2024-09-02T01:00:00")]
    with open(os.path.join(landing, "a.json"), "w") as handle:
        json.dump(stamped, handle)
    late = os.path.join(scratch_dir, "late")
    feed_stream.keep_late_arrivals(feed_stream.read_landed(spark, landing), late, os.path.join(scratch_dir, "c"))
    assert spark.read.schema(feed_stream.LATE_SCHEMA).parquet(late).count() == 0


def test_command_line_daily_load_from_landed_pages(spark, scratch_dir):
    from crashlens.__main__ import main

    landing = os.path.join(scratch_dir, "landing")
    write_pages(landing, [[record("1", "2024-09-01"), record("2", "2024-08-30")]])
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    args = ["load", "--landed", landing, "--cursor", cursor.path, "--target", target,
            "--staging", os.path.join(scratch_dir, "stage")]
    assert main(args) == 0
    assert [r.collision_id for r in spark.read.parquet(target).collect()] == [1]
    assert cursor.read() == "2024-09-01"


def test_paged_source_caps_parallel_requests(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pages")
    write_pages(folder, [[record(str(i), "2024-09-01")] for i in range(5)])
    df = feed_api.read_feed_api(spark, folder, transport="folder", max_parallel=2)
    assert df.rdd.getNumPartitions() == 2
    assert sorted(int(r.collision_id) for r in df.collect()) == [0, 1, 2, 3, 4]


def test_daily_load_from_a_landed_extract(spark, scratch_dir):
    feed = feed_frame(spark, [record("1", "2024-09-01"), record("2", "2024-09-02")])
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    landing = os.path.join(scratch_dir, "extract")
    result = daily_load(spark, feed, cursor, target, os.path.join(scratch_dir, "stage"), landing_path=landing)
    assert result.batch_rows == 2 and result.cursor_after == "2024-09-02"
    assert spark.read.parquet(landing).count() == 2
    assert spark.read.parquet(target).count() == 2


def test_a_failing_page_leaves_target_and_cursor_unchanged(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pages")
    write_pages(folder, [[record("1", "2024-09-01")], [record("2", "2024-09-02")]])
    with open(os.path.join(folder, "page-00001.json"), "w") as handle:
        handle.write("[{broken")  # deliberately corrupted page, made up for the test
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    extract = feed_api.read_feed_api(spark, folder, after=cursor.read(), transport="folder")
    with pytest.raises(Exception):
        daily_load(spark, extract, cursor, target, os.path.join(scratch_dir, "stage"),
                   landing_path=os.path.join(scratch_dir, "extract"))
    assert spark.read.parquet(target).count() == 0
    assert cursor.read() == "2024-08-31"


def test_streams_without_landed_files_leave_empty_tables(spark, scratch_dir):
    landing, ckpt = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")
    os.makedirs(landing)
    table = VersionedTable(spark, os.path.join(scratch_dir, "table"))
    feed_stream.keep_latest_versions(feed_stream.read_landed(spark, landing), table, f"{ckpt}1")
    feed_stream.keep_daily_borough_counts(feed_stream.read_landed(spark, landing), table, f"{ckpt}2")
    assert table.read(feed_stream.COUNTS_SCHEMA).count() == 0
    assert feed_stream.fetch_day_summary(spark, os.path.join(scratch_dir, "never_written")).count() == 0


def test_stream_counts_after_every_file_use_the_newest_versions(spark, scratch_dir):
    deliveries = [
        ("a.json", "2024-09-02T01:00:00", [record("1", "2024-09-01"), record("2", "2024-09-01")]),
        ("b.json", "2024-09-03T01:00:00", [record("1", "2024-09-01", number_of_persons_injured="4", borough="BRONX")]),
        ("c.json", "2024-09-04T01:00:00", [record("3", "2024-09-02"), record("2", "2024-09-03")]),
        ("d.json", "2024-09-05T01:00:00", [record("1", "2024-09-01", borough=None)]),
    ]
    landing, ckpt = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")
    os.makedirs(landing)
    table, seen = VersionedTable(spark, os.path.join(scratch_dir, "counts")), []
    for name, fetched, records in deliveries:
        stamped = [dict(r, file_name=name, page_no=0, row_no=i, fetched_at=fetched) for i, r in enumerate(records)]
        with open(os.path.join(landing, name), "w") as handle:
            json.dump(stamped, handle)
        feed_stream.keep_daily_borough_counts(feed_stream.read_landed(spark, landing), table, ckpt)
        seen.append({(r.crash_date.day, r.borough, r.crashes, r.injured) for r in table.read(feed_stream.COUNTS_SCHEMA).collect()})
    assert seen == [
        {(1, "QUEENS", 2, 2)},
        {(1, "QUEENS", 1, 1), (1, "BRONX", 1, 4)},
        {(3, "QUEENS", 1, 1), (1, "BRONX", 1, 4), (2, "QUEENS", 1, 1)},
        {(3, "QUEENS", 1, 1), (1, None, 1, 1), (2, "QUEENS", 1, 1)},
    ]


def test_convert_a_csv_export_and_report_on_it(spark, scratch_dir):
    from crashlens import jobs
    from crashlens.__main__ import main

    path = os.path.join(scratch_dir, "export.csv")
    header = ",".join(["H"] * 29)
    line = ",".join(["09/01/2024", "2:30", "BRONX"] + [""] * 7 + ["0"] * 8 + [""] * 5 + ["7"] + [""] * 5)
    with open(path, "w") as handle:
        handle.write(header + "\n" + line + "\n" + line + "\n")
    tables = os.path.join(scratch_dir, "tables")
    assert main(["convert", tables, "--export-csv", path]) == 0
    assert [tuple(r) for r in jobs.borough_counts(spark, tables).collect()] == [("BRONX", 2)]


def test_cursor_values_must_be_dates(spark, scratch_dir):
    cursor = CursorStore(spark, os.path.join(scratch_dir, "cursor"))
    with pytest.raises(ValueError):
        cursor.write("2024-08-31' OR '1'='1")  # made-up malformed value for the test
    cursor.write("2024-08-31")
    with pytest.raises(ValueError):
        cursor.write("2024-08-30")
    assert cursor.read() == "2024-08-31"


def test_a_cut_page_stops_the_stream_and_loads_in_full_once_repaired(spark, scratch_dir):
    folder, target = os.path.join(scratch_dir, "pages"), os.path.join(scratch_dir, "target")
    pages = [[record("1", "2024-09-01"), record("2", "2024-09-01")], [record("3", "2024-09-02"), record("4", "2024-09-02")]]
    write_pages(folder, pages)
    page = os.path.join(folder, "page-00001.json")
    with open(page) as handle:
        whole = handle.read()
    with open(page, "w") as handle:
        handle.write(whole[: len(whole) // 2])  # deliberately cut short for the test
    load = lambda: feed_stream.load_available(feed_stream.read_landed(spark, folder), target, os.path.join(scratch_dir, "checkpoint"))
    with pytest.raises(Exception):
        load()
    with open(page, "w") as handle:
        handle.write(whole)
    load()
    assert sorted(r.collision_id for r in spark.read.schema(CURATED_SCHEMA).parquet(target).collect()) == [1, 2, 3, 4]


def test_written_csv_reads_back_equal(spark, scratch_dir):
    odd = ['12 "A", B\\', " padded  ", "", None, "two\nlines", "plain, comma", '"']  # made up for the test
    rows = [(str(i), *[value] * (len(RAW_SCHEMA) - 1)) for i, value in enumerate(odd)]
    table = spark.createDataFrame(rows, RAW_SCHEMA)
    write_csv(table, os.path.join(scratch_dir, "csv"))
    back = read_export_csv(spark, os.path.join(scratch_dir, "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))


def test_a_large_task_writes_csv_files_of_bounded_length(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(writers, "CSV_LINES", 10)
    folder = os.path.join(scratch_dir, "csv")
    write_csv(spark.range(95).coalesce(1), folder)
    back = spark.read.option("header", True).csv(folder)
    assert len(back.inputFiles()) == 10 and back.count() == 95


def test_an_empty_extract_leaves_earlier_ones_alone(spark, scratch_dir):
    target, cursor = _target(spark, scratch_dir, "2024-08-31")
    landing, stage = os.path.join(scratch_dir, "extract"), os.path.join(scratch_dir, "stage")
    feed = feed_frame(spark, [record("1", "2024-09-01")])
    for _ in range(2):
        daily_load(spark, feed, cursor, target, stage, landing_path=landing)
    assert spark.read.parquet(landing).count() == 1 and spark.read.parquet(target).count() == 1
    assert days_before("2024-03-01", 2) == "2024-02-28"


def test_pages_that_land_after_planning_change_nothing(scratch_dir):
    folder = os.path.join(scratch_dir, "pages")
    write_pages(folder, [[record("1", "2024-09-01")], [record("2", "2024-09-02")]])
    reader = feed_api.CrashFeedReader({"url": f"file:{folder}", "transport": "folder"})
    planned = reader.partitions()
    with open(os.path.join(folder, "earlier.json"), "w") as handle:  # sorts before the other pages
        json.dump([record("3", "2024-09-03")], handle)
    batches = [b for part in planned for b in reader.read(part)]
    assert [b.column("collision_id").to_pylist() for b in batches] == [["1"], ["2"]]


def test_live_pages_follow_the_row_id_and_include_records_added_meanwhile(monkeypatch):
    feed = [record(None if i < 3 else "7", "2024-09-01", off_street_name=str(i)) for i in range(5)]

    def answer(url, params, retries, timeout):  # stands in for the live feed
        if "$select" in params:
            return [{"n": "4"}]
        assert params["$order"] == ":id"
        return feed[params["$offset"]:][:params["$limit"]]

    monkeypatch.setattr(feed_api, "_http_get", answer)
    reader = feed_api.CrashFeedReader({"url": "https://feed.invalid/rows.json", "page_size": "2"})
    parts = reader.partitions()
    assert len(parts) == 2
    names = [n for part in parts for b in reader.read(part) for n in b.column("off_street_name").to_pylist()]
    assert names == ["0", "1", "2", "3", "4"]


@pytest.mark.parametrize("low, high, parts", [(1, 100, 4), (5, 6, 32), (7, 7, 3), (-10, 3, 5), (None, None, 4), (1, 9, 1)])
def test_id_ranges_hold_every_row_once(spark, low, high, parts):
    ids = [None] if low is None else [None, low - 1, *range(low, high + 1), high + 1]
    table = spark.createDataFrame([(i,) for i in ids], "collision_id long")
    ranges = id_ranges(low, high, parts)
    assert len(ranges) <= parts
    held = [r.collision_id for condition in ranges for r in table.where(condition).collect()]
    assert sorted(held, key=str) == sorted(ids, key=str)


def test_the_versions_table_holds_one_row_per_crash(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for day, borough in ((2, "QUEENS"), (3, "BRONX")):
        stamped = [dict(record(i, "2024-09-01", borough=borough), file_name=f"{day}.json", page_no=0, row_no=0,
                        fetched_at=f"2024-09-0{day}T01:00:00") for i in ("1", "2")[: 4 - day]]
        with open(os.path.join(landing, f"{day}.json"), "w") as handle:
            json.dump(stamped, handle)
    table = VersionedTable(spark, os.path.join(scratch_dir, "current"))
    landed = feed_stream.read_landed(spark, landing, max_files_per_trigger=1)
    feed_stream.keep_latest_versions(landed, table, os.path.join(scratch_dir, "checkpoint"))
    rows = table.read(feed_stream.VERSIONS_SCHEMA).select("collision_id", "borough").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "BRONX"), (2, "QUEENS")]


def test_a_long_backlog_takes_few_micro_batches(spark, scratch_dir):
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    os.makedirs(landing)
    for day in range(1, 8):
        stamped = [dict(record("1", "2024-09-01", borough=str(day)), file_name=f"{day}.json", page_no=0, row_no=0, fetched_at=f"2024-09-0{day}T01:00:00")]
        with open(os.path.join(landing, f"{day}.json"), "w") as handle:
            json.dump(stamped, handle)
    table = VersionedTable(spark, os.path.join(scratch_dir, "current"))
    before = spark.conf.get(feed_stream.STATE_STORE)
    landed = feed_stream.read_landed(spark, landing, max_files_per_trigger=1, most_batches=3)
    feed_stream.keep_latest_versions(landed, table, checkpoint)
    assert [r.borough for r in table.read(feed_stream.VERSIONS_SCHEMA).collect()] == ["7"]
    batches = [name for name in os.listdir(os.path.join(checkpoint, "offsets")) if name.isdigit()]
    assert len(batches) == 3
    with open(os.path.join(checkpoint, "offsets", "0")) as offsets:
        assert feed_stream.ON_DISK in offsets.read()
    assert spark.conf.get(feed_stream.STATE_STORE) == before
