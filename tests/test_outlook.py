"""Estimates of recent days and forecasts of the next month, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import circumstances, outlook, proximity
from crashlens.schema import BOROUGHS
from tests.test_history_and_merge import delivered
from tests.test_proximity import crash
from tests.test_rules import export_rows


def test_recent_days_are_raised_by_what_usually_comes_late(spark):
    day = lambda d: {"crash_date": f"2024-08-0{d}T00:00:00.000"}
    rows = [(1, 0, "1", "0", day(1)), (2, 0, "2", "0", day(1)), (2, 1, "3", "0", day(2)), (3, 0, "4", "0", day(3))]
    rows += [(2, 2, "1", "5", day(1)), (3, 1, "x", "0", day(3)), (3, 2, "5", "0", day(4)), (3, 3, "4", "1", day(3))]
    got = {r.crash_date.day: tuple(r)[1:] for r in outlook.recent_crash_estimate(delivered(spark, *rows)).collect()}
    # One of the three crashes dated up to the day before came a day late; none came later.
    assert got == {1: (2, 1.0, 2.0), 2: (1, 1.0, 1.0), 3: (1, pytest.approx(2 / 3), pytest.approx(1.5))}
    assert outlook.recent_crash_estimate(delivered(spark, *rows).limit(0)).count() == 0


def test_forecast_continues_a_weekly_rhythm_and_ignores_later_days(spark):
    start = dt.date(2022, 6, 1)
    days = spark.range(761).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    base = export_rows(spark, {}).drop("borough", "crash_date")
    many = days.withColumn("n", F.dayofweek("day") * 2).select("day", F.explode(F.sequence(F.lit(1), F.col("n"))), F.lit("QUEENS").alias("borough"))
    made = many.select(F.date_format("day", "MM/dd/yyyy").alias("crash_date"), "borough").crossJoin(F.broadcast(base))
    later = made.where("crash_date = '06/01/2024'").withColumn("crash_date", F.lit("07/09/2024"))
    for crashes, known in ((made, 0), (made.unionByName(later), 14)):
        got = outlook.borough_crash_forecast(crashes).collect()
        assert len(got) == 5 * 31 and {r.borough for r in got} == set(BOROUGHS)
        assert all(r.forecast == pytest.approx((r.day.isoweekday() % 7 + 1) * 2 if r.borough == "QUEENS" else 0) for r in got)
        assert sum(r.crashes for r in got) == known


def test_forecast_without_any_crash_to_learn_from(spark):
    got = outlook.borough_crash_forecast(export_rows(spark, {"crash_date": "07/02/2024", "borough": "BRONX"})).collect()
    assert sum(r.crashes for r in got) == 1 and {r.forecast for r in got} == {0.0}


def test_forecast_of_stored_crashes_is_close_to_recent_weekday_means(spark, tables_dir):
    from crashlens.plans.temporal import borough_days
    from crashlens.sources.tables import crash_reports

    days = {(r.borough, r.day): r.n for r in borough_days(crash_reports(spark, tables_dir)).groupBy("borough", "day").agg(F.count("*").alias("n")).collect()}
    got = jobs.borough_crash_forecast(spark, tables_dir).collect()
    usual = lambda r: sum(days.get((r.borough, r.day - dt.timedelta(days=k)), 0) for k in range(1, 93) if (r.day - dt.timedelta(days=k) < dt.date(2024, 7, 1) <= r.day - dt.timedelta(days=k - 56)) and k % 7 == 0) / 8
    assert sum(abs(r.forecast - r.crashes) for r in got) <= 1.05 * sum(abs(usual(r) - r.crashes) for r in got)


@pytest.mark.parametrize("few_places", [100_000, 0])
def test_positions_by_intersection(spark, few_places):
    at = dt.datetime(2024, 1, 1)
    place = lambda lat, lon, a, b: crash("1", at, lat, lon, on_street_name=a, cross_street_name=b)
    rows = [place(40, -74, "Main St", "1  AVENUE "), place(41, -73, "1 AVENUE", "MAIN ST"), place(41, -73, "main st", "1 avenue"), place(0, 0, " main  st", "1 Avenue")]
    rows += [place(44, -70, "1 avenue", "main st"), place(None, 5, "MAIN ST", ""), place(95, 5, "MAIN ST", "2 AVENUE"), place(7, 8, None, None), place(0, 0, None, "MAIN ST")]
    found = proximity.complete_coordinates(export_rows(spark, *rows), few_places).collect()
    assert sorted((r.latitude, r.full_latitude or 0, r.full_longitude or 0, r.position_source) for r in found) == [
        ("0", 0, 0, "none"), ("0", 41.0, -73.0, "intersection"), ("40", 40.0, -74.0, "reported"), ("41", 41.0, -73.0, "reported"), ("41", 41.0, -73.0, "reported"),
        ("44", 44.0, -70.0, "reported"), ("7", 7.0, 8.0, "reported"), ("95", 0, 0, "none"), ("None", 0, 0, "none"),
    ]


def test_clusters_score_areas_and_not_their_size(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [crash("1", at, 40 + i / 100 + 0.005, -74.005, number_of_persons_injured=str(int(i < 2))) for i in range(6)]
    once, twice = (sorted(tuple(r) for r in proximity.severe_crash_clusters(export_rows(spark, *held)).collect()) for held in (rows, rows * 2))
    # Two of six cells have a severe crash: the mean is 1/3 and the variance 2/9.
    want = [(2 - 2 / 3) / (2 / 9 * 2 * 4 / 5) ** 0.5, (2 - 1) / (2 / 9 * 3 * 3 / 5) ** 0.5]
    assert [r[4] for r in once[:2]] == pytest.approx(want) and [r[4] for r in twice] == pytest.approx([r[4] for r in once])
    assert [r[:4] for r in twice[:1]] == [(4000, -7401, 2, 2)]
    alone = proximity.severe_crash_clusters(export_rows(spark, rows[0])).collect()
    assert [r.z_score for r in alone] == [None] and proximity.severe_crash_clusters(export_rows(spark, {})).count() == 0


def test_factor_risk_is_compared_among_like_crashes(spark):
    made = lambda n, hour, factor, killed: [{"crash_time": hour, "contributing_factor_vehicle_2": factor, "number_of_persons_killed": killed}] * n
    # At night crashes are deadlier, and speeding is commoner; within each band it makes no difference.
    rows = made(4, "2:00", "Unsafe Speed", "1") + made(4, "2:00", "Unsafe Speed", "0") + made(1, "2:00", None, "1") + made(1, "2:00", "", "0")
    rows += made(1, "9:00", "Unsafe Speed", "1") + made(3, "9:00", "Unsafe Speed", "0") + made(4, "9:00", "Unspecified", "1") + made(12, "9:00", None, "0")
    (got,) = circumstances.adjusted_factor_risk(export_rows(spark, *rows)).collect()
    assert (got.factor, got.crashes, got.fatal_crashes, got.adjusted_ratio) == ("Unsafe Speed", 12, 5, pytest.approx(1.0))
    assert got.crude_ratio == pytest.approx((5 * 18 / 30) / (5 * 12 / 30))
    (alone,) = circumstances.adjusted_factor_risk(export_rows(spark, rows[0])).collect()
    assert alone.adjusted_ratio is None and alone.crude_ratio is None
