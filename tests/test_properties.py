"""Properties of the text rules and laws of the reports, on generated input.

Generated strings are made up for the tests. Each property gathers many
examples into one DataFrame so that Spark runs once per property.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.functions.parsing import time_hour, to_int
from crashlens.functions.text import normalise_name
from crashlens.plans import approx, streets
from crashlens.schema import RAW_COLUMNS, RAW_SCHEMA

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")

number_text = st.text(alphabet="0123456789+-. na/", max_size=12)
time_text = st.text(alphabet="0123456789:", max_size=6)
words = st.lists(st.text(alphabet="abcxyzÉéß", min_size=1, max_size=5), min_size=1, max_size=3)


def python_int(text):
    if text is None or not INT_RE.match(text):
        return None
    value = int(text.strip())
    return value if -(2**31) <= value < 2**31 else None


def python_hour(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", text or "")
    if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
        return None
    return int(m.group(1))


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=200))
def test_integers_accept_only_whole_numbers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_int("t").alias("v")).collect()]
    assert got == [python_int(t) for t in texts]


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=200))
def test_times_need_a_valid_hour_and_minute(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(time_hour("t").alias("v")).collect()]
    assert got == [python_hour(t) for t in texts]


def variants(parts, flips, pads):
    """Spellings of one name: case changed per character, runs of white space
    between and around the words."""
    out = []
    for flip, pad in zip(flips, pads):
        text = pad.join(
            "".join(ch.swapcase() if (i + flip) % 2 else ch for i, ch in enumerate(word)) for word in parts
        )
        out.append(pad + text + pad)
    return out


@SETTINGS
@given(words, st.lists(st.integers(0, 1), min_size=3, max_size=3), st.lists(st.sampled_from([" ", "  ", "\t", " \t "]), min_size=3, max_size=3))
def test_spelling_variants_normalise_together(spark, parts, flips, pads):
    names = variants(parts, flips, pads)
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.v for r in df.select(normalise_name("n").alias("v")).collect()}
    assert len(got) == 1 and None not in got


def export(spark, rows):
    return spark.createDataFrame(
        [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA
    )


def test_street_components_ignore_case_and_spacing(spark):
    pairs = [("Main St", "1st Ave"), ("1st Ave", "Oak  Rd"), ("Elm St", "Pine Rd"), ("Lone Way", None)]
    plain = export(spark, [{"on_street_name": a, "cross_street_name": b} for a, b in pairs])
    spelled = export(spark, [
        {"on_street_name": f"  {a.upper()} ", "cross_street_name": None if b is None else b.lower().replace(" ", "\t")}
        for a, b in pairs
    ])
    first = {tuple(r) for r in streets.street_network_components(plain).collect()}
    second = {tuple(r) for r in streets.street_network_components(spelled).collect()}
    assert first == second
    assert ("OAK RD", "1ST AVE") in first and ("PINE RD", "ELM ST") in first and ("LONE WAY", "LONE WAY") in first


def test_copies_never_change_the_distinct_estimate(spark, tables_dir):
    from crashlens.sources.tables import crash_reports

    df = crash_reports(spark, tables_dir)
    once = {(r.year, r.month): r.distinct_ids for r in approx.distinct_crashes_per_month(df).collect()}
    thrice = df.unionByName(df).unionByName(df.where(F.col("borough").isNotNull()))
    again = {(r.year, r.month): r.distinct_ids for r in approx.distinct_crashes_per_month(thrice).collect()}
    assert once == again
