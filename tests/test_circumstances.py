"""Frequent circumstances and the learned risk, on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import circumstances
from tests.test_rules import export_rows

FACTORS = ["Unsafe Speed", "Glare", "Unspecified", "", None]


def made(r: random.Random, size: int, **more):
    out = []
    for _ in range(size):
        row = {"borough": r.choice(["QUEENS", "0", None, "BRONX"]), "crash_time": r.choice(["3:10", "13:00", "x"]), "vehicle_type_code1": r.choice(["Sedan", "UNKNOWN", None])}
        row |= {f"contributing_factor_vehicle_{i}": r.choice(FACTORS) for i in (1, 2)}
        row |= {"number_of_persons_injured": r.choice("001"), "crash_date": r.choice(["03/09/2020", "06/15/2023", "02/01/2024"])}
        out.append(row | {k: v(row) for k, v in more.items()})
    return out


def test_patterns_equal_counting_every_set(spark):
    rows = made(random.Random(1), 297) + [{"borough": "RARE", "collision_id": None}] * 9
    rows += [{"borough": "EDGE", "crash_time": "22:00"}] * 3
    band = {"3:10": "Late Night", "13:00": "Afternoon", "10:00": "Morning"}
    crashes, severe = Counter(), Counter()
    for row in rows[:297] + rows[-3:]:
        own = {f"time={band.get(row.get('crash_time', '10:00'), 'Night')}"}
        own |= {f"borough={row['borough']}"} if row["borough"] not in (None, "0") else set()
        own |= {f"factor={f}" for k, f in row.items() if k.startswith("contributing") and f not in (None, "", "Unspecified")}
        own |= {f"vehicle={v}" for k, v in row.items() if k.startswith("vehicle") and v not in (None, "UNKNOWN")}
        for size in (1, 2, 3):
            for held in itertools.combinations(sorted(own), size):
                crashes[held] += 1
                severe[held] += row.get("number_of_persons_injured") == "1"
    share = sum(row.get("number_of_persons_injured") == "1" for row in rows) / 300
    got = {tuple(r.conditions): (r.crashes, r.severe_crashes, r.severe_share, r.lift) for r in circumstances.severe_patterns(export_rows(spark, *rows)).collect()}
    want = {k: (n, severe[k], severe[k] / n, pytest.approx(severe[k] / n / share)) for k, n in crashes.items() if n >= 3}
    assert got == want and ("borough=EDGE", "time=Night") in got


def test_patterns_without_severe_or_any_crashes(spark):
    found = circumstances.severe_patterns(export_rows(spark, {"borough": "BRONX"})).collect()
    assert {(tuple(r.conditions), r.severe_share, r.lift) for r in found} == {
        (("borough=BRONX",), 0.0, None), (("time=Morning",), 0.0, None), (("borough=BRONX", "time=Morning"), 0.0, None),
    }
    assert circumstances.severe_patterns(export_rows(spark, {}).limit(0)).count() == 0


def test_a_factor_that_decides_is_learned(spark):
    r = random.Random(3)
    named = lambda row: "Glare" in (row["contributing_factor_vehicle_1"], row["contributing_factor_vehicle_2"])
    rows = made(r, 20_000, number_of_persons_injured=lambda row: "1" if named(row) else "0")
    rows = [row | ({} if r.random() < 0.2 or not named(row) else {f"contributing_factor_vehicle_{i}": "Unsafe Speed" for i in (1, 2)} | {"number_of_persons_injured": "0"}) for row in rows]
    rows = [row | {"collision_id": str(int(named(row)))} for row in rows]
    found = circumstances.severe_risk(export_rows(spark, *rows)).collect()
    assert len(found) == sum(row["crash_date"].endswith("2024") for row in rows) > 1000
    assert all((row.risk > 0.5) == (row.collision_id == "1") and 0 <= row.risk <= 1 for row in found)


def test_stored_crashes_are_scored_no_worse_than_by_their_share(spark, tables_dir):
    found = jobs.severe_crash_risk(spark, tables_dir).collect()
    from pyspark.sql import functions as F

    from crashlens.functions.parsing import us_date
    from crashlens.plans.severity import severe, typed_counts
    from crashlens.sources.tables import crash_reports

    before = typed_counts(crash_reports(spark, tables_dir)).where("collision_id IS NOT NULL").where(us_date("crash_date") < F.lit("2024-01-01"))
    share = severe(before).count() / before.count()
    loss = lambda risk, hit: -math.log(max(risk if hit else 1 - risk, 1e-15))
    assert sum(loss(r.risk, r.severe) for r in found) <= 1.03 * sum(loss(share, r.severe) for r in found)


def test_risk_with_nothing_to_learn_from(spark):
    rows = [{"crash_date": "05/05/2024"}, {"crash_date": "05/05/2024", "number_of_persons_killed": "1"}, {"crash_date": "x"}]
    assert [r.risk for r in circumstances.severe_risk(export_rows(spark, *rows)).collect()] == [0.5, 0.5]
    alike = circumstances.severe_risk(export_rows(spark, *rows, {"crash_date": "05/05/2020"})).collect()
    assert len({r.risk for r in alike}) == 1 and 0 <= alike[0].risk <= 1


def test_risk_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [{"crash_date": f"05/05/{year}", "number_of_persons_killed": killed} for year in (2020, 2024) for killed in "01"]
    assert len({r.risk for r in circumstances.severe_risk(export_rows(spark, *rows)).collect()}) == 1
