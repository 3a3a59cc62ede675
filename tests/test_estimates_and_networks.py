"""Estimates checked against exact answers; components against union-find."""

from __future__ import annotations

import re

import pytest

from crashlens import jobs
from crashlens.plans import streets
from crashlens.plans.sqltext import sql_hour, sql_minute, sql_us_date
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


def test_distinct_crashes_per_month_within_five_percent(spark, tables_dir, con):
    got = {(r.year, r.month): r.distinct_ids for r in jobs.approx_distinct_crashes_per_month(spark, tables_dir).collect()}
    d = sql_us_date("crash_date")
    exact = dict(
        ((y, m), n)
        for y, m, n in con.execute(
            f"SELECT year({d}), month({d}), count(DISTINCT collision_id) FROM crash_reports "
            f"WHERE collision_id IS NOT NULL AND {d} IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_top_streets_within_bounds(spark, tables_dir, con):
    got = {r.on_street_name: r.crashes for r in jobs.approx_top_streets(spark, tables_dir).collect()}
    exact = dict(con.execute(
        "SELECT on_street_name, count(*) FROM crash_reports WHERE on_street_name IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) <= 10
    for street, est in got.items():
        assert abs(est - exact[street]) <= 0.001 * n
        assert exact[street] >= tenth - 0.002 * n
    for street, true in exact.items():
        if true > tenth + 0.002 * n:
            assert street in got


def test_minute_quantiles_within_rank_error(spark, tables_dir, con):
    t = "crash_time"
    values = [v for (v,) in con.execute(
        f"SELECT {sql_hour(t)} * 60 + {sql_minute(t)} FROM crash_reports "
        f"WHERE collision_id IS NOT NULL AND {sql_hour(t)} IS NOT NULL"
    ).fetchall()]
    n = len(values)
    rows = jobs.approx_crash_minute_quantiles(spark, tables_dir).collect()
    assert [r.p for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9]
    present = set(values)
    for r in rows:
        below = sum(1 for v in values if v < r.minute_of_day)
        at_or_below = sum(1 for v in values if v <= r.minute_of_day)
        assert r.minute_of_day in present
        assert below <= r.p * n + 0.01 * n
        assert at_or_below >= r.p * n - 0.01 * n


def _norm(name):
    if name is None:
        return None
    s = re.sub(r"\s+", " ", name).strip().upper()
    return s or None


def test_street_components_equal_union_find(spark, tables_dir, con):
    rows = con.execute("SELECT on_street_name, cross_street_name FROM crash_reports").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        a, b = _norm(a), _norm(b)
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = {x: min(group) for group in members.values() for x in group}
    got = {r.street: r.component for r in jobs.street_network_components(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("few", [100_000, 0])
def test_a_long_chain_and_a_hub_are_one_network_each(spark, few, monkeypatch):
    monkeypatch.setattr(streets, "FEW_LABELS", few)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(40)] + [("hub", f"x{i}") for i in range(30)]
    nodes = spark.createDataFrame([(n,) for n in {n for link in links for n in link} | {"alone"}], "street string")
    edges = spark.createDataFrame([*links, *((b, a) for a, b in links)], "src string, dst string")
    got = {r.street: r.component for r in streets.components(nodes, edges).collect()}
    assert got == {n: {"c": "c000", "h": "hub", "x": "hub", "a": "alone"}[n[0]] for n in got} and len(got) == 73
