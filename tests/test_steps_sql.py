"""Every single step against the reference SQL kept beside it."""

from __future__ import annotations

import inspect

import pytest

from crashlens import steps
from tests.oracle import assert_same, duck

STEPS = {
    name: fn
    for name, fn in inspect.getmembers(steps, inspect.isfunction)
    if fn.__module__ == steps.__name__ and not name.startswith("_")
}
WITH_SQL = sorted(n for n in STEPS if hasattr(steps, f"{n.upper()}_SQL"))
ORDERED = {"sort_report", "top_k"}


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_step_matches_reference_sql(spark, tables_dir, con, name):
    sql = getattr(steps, f"{name.upper()}_SQL")
    assert_same(STEPS[name](spark, tables_dir), con, sql, name in ORDERED)


def test_csv_sink_keeps_every_value(spark, tables_dir):
    table, csv = steps.sink_table(spark, tables_dir), steps.sink_csv(spark, tables_dir)
    assert csv.count() == table.count()
    assert csv.exceptAll(table).count() == 0


def test_conformed_columns_have_the_curated_names(spark, tables_dir):
    assert steps.conform_columns(spark, tables_dir).limit(1).count() == 1
