"""Edge cases of the column rules and reports, on rows written here.

Every row is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.functions import common, parsing
from crashlens.operators.cleaning import clean_export, curate_export
from crashlens.operators import rows
from crashlens.operators.rows import replicate, row_counts, split_repeated
from crashlens.plans import audits, location, severity, slots, temporal
from crashlens.schema import RAW_COLUMNS, RAW_SCHEMA


def export_rows(spark, *rows):
    """Raw export rows from dicts; unnamed fields are NULL, counts default to '0'."""
    out = []
    for r in rows:
        base = {c: "0" for c in RAW_COLUMNS if c.startswith("number_of_")}
        base.update({"collision_id": "1", "crash_date": "03/09/2024", "crash_time": "10:00"})
        base.update(r)
        out.append(tuple(base.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(out, RAW_SCHEMA)


def labels(df):
    return [tuple(r) for r in severity.severity_labels(df).select(
        "total_injuries", "total_fatalities", "severity_category",
        "severity_persons", "severity_any_injury", "severity_final").collect()]


def test_totals_double_count_persons(spark):
    df = export_rows(
        spark,
        {"number_of_persons_injured": "1", "number_of_motorist_injured": "1"},
        {"number_of_persons_injured": "2", "number_of_motorist_injured": "2"},
        {"number_of_persons_killed": "1", "number_of_pedestrians_killed": "1"},
    )
    got = labels(df)
    assert got[0][:3] == (2, 0, "Moderate") and got[0][5] == "Serious Injury"
    assert got[1][2] == "Severe"
    assert got[2][1] == 2 and got[2][2] == "Moderate" and got[2][5] == "Fatality"


def test_null_count_falls_through(spark):
    df = export_rows(spark, {"number_of_persons_injured": "1", "number_of_persons_killed": None})
    (row,) = labels(df)
    assert row[1] is None and row[2] == "Severe"
    assert row[3:] == ("Minor Damage", "Minor Damage", "Minor Damage")


def test_rules_differ_by_scope(spark):
    df = export_rows(spark, {"number_of_cyclist_injured": "1"}, {"number_of_motorist_killed": "1"})
    a, b = labels(df)
    assert a[3:] == ("Minor Damage", "Serious Injury", "Serious Injury")
    assert b[3:] == ("Minor Damage", "Minor Damage", "Fatality")


def test_time_of_day_bands_and_weekend(spark):
    times = ["0:00", "5:59", "6:00", "11:59", "12:00", "16:59", "17:00", "20:59", "21:00", "23:59"]
    df = export_rows(spark, *[{"crash_time": t, "crash_date": "03/06/2024"} for t in times])
    got = [r.time_of_day for r in curate_export(df).collect()]
    assert got == ["Late Night"] * 2 + ["Morning"] * 2 + ["Afternoon"] * 2 + ["Evening"] * 2 + ["Night"] * 2


def test_bad_time_on_a_saturday(spark):
    df = export_rows(spark, {"crash_date": "03/09/2024", "crash_time": None},
                     {"crash_date": "03/09/2024", "crash_time": "25:61"})
    for row in curate_export(df).collect():
        assert row.crash_timestamp is None and row.year is None
        assert row.time_of_day == "Night" and row.is_weekend is False
    assert [tuple(r) for r in temporal.by_period(df, "day_of_week").collect()] == [(7, 2)]


def test_timestamp_does_not_depend_on_the_session_zone(spark):
    df = export_rows(spark, {"crash_date": "03/10/2024", "crash_time": "2:30"})
    row = clean_export(df).first()
    assert row.CRASH_TIMESTAMP.hour == 2 and row.CRASH_TIMESTAMP.minute == 30


def test_ids_null_and_non_numeric(spark):
    df = export_rows(spark, {"collision_id": None}, {"collision_id": "abc"})
    rows = curate_export(df).collect()
    assert len(rows) == 1 and rows[0].collision_id is None


def test_three_copies_give_two_surplus_rows_and_one_repeated_key(spark):
    df = export_rows(spark, {}, {}, {})
    assert audits.surplus_rows(df).count() == 2
    assert [tuple(r) for r in audits.duplicate_keys(df).collect()] == [("1", 3)]


@pytest.mark.parametrize("few", [100, 0])
def test_only_rows_that_may_repeat_are_compared_in_full(spark, few):
    df = export_rows(spark, {"collision_id": None}, {"collision_id": None}, {}, {"borough": None, "zip_code": "1"}, {"borough": "1", "zip_code": None})
    once, others = split_repeated(df, few)
    assert others.count() == (4 if few else 5)
    assert (once.count() if few else once) == (1 if few else None)


def test_distinct_rows_tell_null_columns_apart(spark):
    df = export_rows(spark, {"borough": None, "zip_code": "1"}, {"borough": "1", "zip_code": None}, {}, {})
    assert audits.distinct_rows(df).count() == 3
    assert sorted(map(str, audits.distinct_rows(df).collect())) == sorted(map(str, df.distinct().collect()))


def test_surplus_rows_compare_only_rows_that_may_repeat(spark, monkeypatch):
    counted, whole = [], rows.row_counts
    monkeypatch.setattr(rows, "row_counts", lambda df, name: counted.append(df.count()) or whole(df, name))
    assert audits.surplus_rows(export_rows(spark, {}, {}, *[{"collision_id": str(i)} for i in range(5, 9)])).count() == 1
    assert counted == [2]


def test_surplus_rows_are_generated_in_chunks(spark):
    df = export_rows(spark, *[{} for _ in range(7)], {"collision_id": "2"})
    counted = row_counts(df, "_n").where("_n > 1")
    assert replicate(counted, F.col("_n") - 1, chunk=2).count() == 6


def test_unknown_is_a_label_but_UNKNOWN_is_not(spark):
    df = export_rows(spark, {"number_of_persons_killed": "1", "vehicle_type_code1": "UNKNOWN",
                             "vehicle_type_code2": "Unknown"})
    assert [r.vehicle_type for r in slots.top_vehicles(df, "Fatality").collect()] == ["Unknown"]


def test_speeding_in_two_slots(spark):
    df = export_rows(spark, {"contributing_factor_vehicle_1": "Unsafe Speed",
                             "contributing_factor_vehicle_2": "Unsafe Speed"})
    assert [tuple(r) for r in slots.top_factors(df).collect()] == [("Unsafe Speed", 2)]
    assert severity.factor_impact(df).first().speeding_related == 1
    assert severity.factor_fatality_rates(df).first().crashes == 1


def test_empty_factor_counts_only_in_the_export_list(spark):
    df = export_rows(spark, {"contributing_factor_vehicle_1": ""})
    assert slots.top_factors(df).count() == 0
    assert [tuple(r) for r in slots.common_factors(df).collect()] == [("", 1)]


def test_ties_at_rank_k_go_to_the_lower_key(spark):
    df = export_rows(spark, {"on_street_name": "B"}, {"on_street_name": "A"})
    assert [r.on_street_name for r in location.top_streets(df, k=1).collect()] == ["A"]


def test_null_cyclist_count_is_in_neither_cohort(spark):
    df = export_rows(spark, {"number_of_cyclist_killed": None, "number_of_persons_injured": "3"})
    assert severity.cohort_casualties(df, "vulnerable").first().injuries is None
    assert severity.cohort_casualties(df, "vehicle_only").first().injuries is None


def test_fatal_origin_point_counts_for_its_borough_but_is_no_hotspot(spark):
    df = export_rows(spark, {"latitude": "0", "longitude": "0", "borough": "BRONX",
                             "number_of_persons_killed": "1"})
    assert [tuple(r) for r in location.fatalities_by_borough(df).collect()] == [("BRONX", 1)]
    assert location.hotspots(df).count() == 0


@pytest.mark.parametrize("name", ["  Main   St ", "MAIN ST", "main\tst"])
def test_street_names_normalise_together(spark, name):
    df = export_rows(spark, {"on_street_name": name, "number_of_persons_killed": "1"})
    assert [tuple(r) for r in location.street_fatalities(df).collect()] == [("MAIN ST", 1, 0, 1)]


def test_export_audit_counts_in_one_job(spark):
    from crashlens.plans.exports import export_audit

    df = export_rows(spark, {}, {}, {}, {"collision_id": None, "crash_time": None}, {"collision_id": "2", "crash_date": None})
    assert export_audit(df) == {
        "rows": 5, "repeated_ids": 1, "null_ids": 1, "null_dates": 1, "null_times": 1, "surplus_copies": 2,
    }


def test_a_row_repeated_many_times_is_copied_by_many_tasks(spark):
    hot = spark.createDataFrame([("hot", 1000)], "label string, n long")
    copies = replicate(hot.select("label"), F.lit(1000), chunk=100)
    per_task = copies.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 1000
    assert len(per_task) > 1 and max(r["count"] for r in per_task) <= 200


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_dates_do_not_depend_on_the_parser_policy(spark, policy):
    from crashlens.functions.parsing import iso_date, us_date

    texts = ["05/04/2019", "02/30/2020", "02/29/2020", "13/01/2020", "5/4/2019", "2021-08-14", "05/04/20190"]
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy", "CORRECTED")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
    try:
        df = spark.createDataFrame([(t, t) for t in texts], "u string, i string")
        rows = df.select(us_date("u").alias("u"), iso_date(F.lit("2020-02-30T00:00:00.000")).alias("i")).collect()
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
    assert [str(r.u) for r in rows] == ["2019-05-04", "None", "2020-02-29", "None", "None", "None", "None"]
    assert all(r.i is None for r in rows)


def test_named_helpers(spark):
    from crashlens.functions.calendar import with_calendar
    from crashlens.operators.cleaning import drop_placeholders, require

    df = export_rows(
        spark,
        {"borough": "0", "on_street_name": "A", "number_of_persons_injured": "2"},
        {"borough": "Unknown", "on_street_name": None, "number_of_persons_killed": "1"},
        {"borough": None, "on_street_name": "B", "contributing_factor_vehicle_1": "Driver Inattention/Distraction"},
    )
    assert [r.borough for r in drop_placeholders(df, "borough", ["0"]).collect()] == ["Unknown"]
    assert require(df, "on_street_name", "borough").count() == 1
    cal = with_calendar(df.withColumn("d", F.to_date(F.lit("2024-03-09"))), "d").first()
    assert (cal.year, cal.month, cal.day_of_week, cal.hour) == (2024, 3, 7, 0)
    assert [tuple(r) for r in severity.casualty_sums(df).collect()] == [(2, 1)]
    assert severity.severe(df).count() == 2
    by_factor = {r.speeding_related: r.crashes for r in severity.factor_impact(df, "Driver Inattention/Distraction").collect()}
    assert by_factor == {1: 1, 0: 2}


def test_odd_numbers_dates_and_sums(spark):
    rows = [("1.5", "05/04/2019"), ("NaN", "05/04/2019\n"), ("1d", None), (" -3e2 ", ""), ("Infinity", "x")]
    table = spark.createDataFrame(rows, "number string, day string")
    found = table.select(parsing.to_double("number"), parsing.us_date("day").cast("string")).collect()
    assert [tuple(r) for r in found] == [(1.5, "2019-05-04"), (None, None), (None, None), (-300.0, None), (None, None)]
    large = spark.range(1).select(common.plus([F.lit(2**31 - 1), F.lit(1)]))
    assert large.first()[0] is None


def test_years_keep_crashes_without_a_date_and_sums_without_a_count(spark):
    df = export_rows(
        spark,
        {"crash_date": "03/09/2023", "number_of_persons_injured": "2"},
        {"crash_date": "12/31/2023", "number_of_persons_killed": "1"},
        {"crash_date": "2023-12-31", "number_of_persons_injured": "n/a", "number_of_persons_killed": None},
        {"crash_date": None, "number_of_persons_injured": None, "number_of_persons_killed": "1.5"},
        {"crash_date": "03/09/2023", "collision_id": None},
    )
    got = temporal.casualty_sums_by_year(df).orderBy("year")
    assert got.columns == ["year", "crashes", "injured", "killed", "severe_crashes", "severe_share"]
    assert [tuple(r) for r in got.collect()] == [(None, 2, None, None, 0, 0.0), (2023, 2, 2, 1, 2, 1.0)]


def test_totals_too_large_for_an_integer_are_severe(spark):
    df = export_rows(spark, {"number_of_persons_injured": "2147483647", "number_of_persons_killed": "1"})
    assert labels(df)[0][:3] == (2147483647, 1, "Severe")
    assert curate_export(df).first().severity_category == "Severe"
