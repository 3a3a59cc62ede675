"""Crashes near each other and boroughs by place, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from crashlens.plans import proximity
from crashlens.schema import RAW_COLUMNS
from tests.test_rules import export_rows


def crash(crash_id, stamp, lat, lon, **more):
    return {"collision_id": crash_id, "crash_date": f"{stamp:%m/%d/%Y}", "crash_time": f"{stamp.hour}:{stamp:%M}", "latitude": str(lat), "longitude": str(lon), **more}


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(chord)))


def following(rows):
    """(id, primary id, minutes, earlier crashes) by comparing all pairs."""
    out = {}
    for b_id, b_time, *b in rows:
        for a_id, a_time, *a in rows:
            gap = (b_time - a_time).total_seconds() // 60
            if a_id != b_id and 1 <= gap <= 60 and metres(a, b) <= 1000:
                held = out.setdefault(b_id, {})
                held[a_id] = min(gap, held.get(a_id, 99))
    return sorted((b, min((g, a) for a, g in held.items())[1], min(held.values()), len(held)) for b, held in out.items())


@pytest.mark.parametrize("lat, lon", [(40.7, -74.0), (0.0, 0.0005), (71.997, 179.9995), (-89.9999, 10.0), (89.995, -180.0)])
def test_following_crashes_anywhere_on_the_globe(spark, lat, lon):
    """Around midnight and cell edges, over the date line and at the poles."""
    r = random.Random(int(lat))
    start = dt.datetime(2023, 12, 31, 23, 0)
    rows = []
    for i in range(150):
        wide = min(180.0, 0.02 / max(math.cos(math.radians(lat)), 1e-4))
        own_lon = (lon + r.uniform(-wide, wide) + 180) % 360 - 180
        rows.append((f"c{i % 120}", start + dt.timedelta(minutes=r.randrange(200)), max(-90, min(90, round(lat + r.uniform(-0.02, 0.02), 6))), round(own_lon, 6)))
    found = proximity.secondary_crashes(export_rows(spark, *[crash(*row) for row in rows]))
    assert sorted(tuple(x) for x in found.collect()) == following(rows)


def test_copies_and_bad_rows_play_no_part(spark):
    at = dt.datetime(2024, 3, 9, 10)
    late = at + dt.timedelta(minutes=60)
    rows = [crash("a", at, 40.7, -74), crash("b", late, 40.7, -74), crash("b", late, 40.7, -74), crash("c", late + dt.timedelta(minutes=1), 0, 0)]
    rows += [crash("d", late, 91, 0), crash(None, at, 40.7, -74), crash("e", late, 40.7, -74, crash_time="25:61"), crash("f", at, 40.7, "x")]
    assert [tuple(x) for x in proximity.secondary_crashes(export_rows(spark, *rows)).collect()] == [("b", "a", 60, 1)]


def test_a_busy_corner_is_spread_by_time(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [crash(str(i), at + dt.timedelta(hours=3 * i), 40.7, -74) for i in range(400)]
    found = proximity.secondary_crashes(export_rows(spark, *rows))
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    points = spark.range(400).select(F.lit(40.7).alias("lat"), F.lit(-74.0).alias("lon"), (F.col("id") * 180).alias("minute"))
    assert proximity.in_cells(points).select("band", "column", "slot").distinct().count() == 400


def test_following_crashes_send_no_side_to_every_task(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [crash(str(i), at + dt.timedelta(minutes=50 * i), 40.7, -74) for i in range(5)]
    found = proximity.secondary_crashes(export_rows(spark, *rows))
    assert found.count() == 4
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few_cells", [100_000, 0])
def test_boroughs_by_place(spark, few_cells):
    at = dt.datetime(2024, 1, 1)
    place = lambda borough, lat=40.705, lon=-74.005: crash("1", at, lat, lon, borough=borough)
    rows = [place("Queens"), place(" BRONX "), place("BROOKLYN", 41), place("nowhere"), place(None), place("0", 0, 0), place(None, 41.5), place(None, None)]
    rows += [place("QUEENS", 50), place("QUEENS", 50), place("BRONX", 50)] + [place(None, 50)] * 12 + [place("BRONX", 0, 0)]
    found = proximity.complete_boroughs(export_rows(spark, *rows), few_cells)
    assert found.columns == [*RAW_COLUMNS, "full_borough", "borough_source"]
    got = sorted((r.borough or "", r.latitude, r.full_borough or "", r.borough_source) for r in found.collect())
    want = [("Queens", "40.705", "QUEENS", "reported"), (" BRONX ", "40.705", "BRONX", "reported"), ("BROOKLYN", "41", "BROOKLYN", "reported")]
    want += [("nowhere", "40.705", "BRONX", "location"), ("", "40.705", "BRONX", "location"), ("0", "0", "", "none"), ("", "41.5", "", "none"), ("", "None", "", "none")]
    want += [("QUEENS", "50", "QUEENS", "reported")] * 2 + [("BRONX", "50", "BRONX", "reported")] + [("", "50", "QUEENS", "location")] * 12 + [("BRONX", "0", "BRONX", "reported")]
    assert got == sorted(want)
