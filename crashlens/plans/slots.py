"""Vehicles and contributing factors: the five-slot column groups.

Slots are unpivoted in one scan (an ``Expand`` over the five columns) instead
of a union of five scans. Labels match exactly as written: ``UNKNOWN`` is a
placeholder, ``Unknown`` is a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import count_if
from crashlens.functions.severity import severity
from crashlens.operators.cleaning import drop_null_keys
from crashlens.operators.ranking import count_by, top_k, top_k_per_group
from crashlens.operators.reshape import distinct_slot_values, melt_slots
from crashlens.plans.severity import typed_counts
from crashlens.plans.sqltext import FACTORS, VEHICLES, sql_severity, sql_slots
from crashlens.schema import (
    FACTOR_COLUMNS,
    FATALITY,
    PLACEHOLDER_BOROUGH,
    SERIOUS_INJURY,
    UNKNOWN_VEHICLE,
    UNSPECIFIED_FACTOR,
    VEHICLE_COLUMNS,
)


def vehicle_mentions(crashes: DataFrame) -> DataFrame:
    """One row per non-NULL vehicle slot: collision id text, slot, vehicle type."""
    return melt_slots(crashes, VEHICLE_COLUMNS, ["collision_id"], "vehicle_type", "slot")


def factor_mentions(crashes: DataFrame) -> DataFrame:
    """One row per non-NULL factor slot: collision id text, slot, factor."""
    return melt_slots(crashes, FACTOR_COLUMNS, ["collision_id"], "factor", "slot")


def _labelled_vehicles(crashes: DataFrame, labels: list[str]) -> DataFrame:
    """Vehicle mentions of crashes whose final-rule label is in ``labels``,
    without NULL and ``UNKNOWN`` types."""
    labelled = typed_counts(crashes).withColumn("severity", severity("any_casualty"))
    chosen = labelled.where(F.col("severity").isin(*labels))
    mentions = melt_slots(chosen, VEHICLE_COLUMNS, ["severity"], "vehicle_type")
    return mentions.where(F.col("vehicle_type") != UNKNOWN_VEHICLE)


def vehicle_severity(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest (vehicle type, label) pairs among severe crashes."""
    mentions = _labelled_vehicles(crashes, [FATALITY, SERIOUS_INJURY])
    counts = count_by(mentions, ["vehicle_type", "severity"], "mentions")
    return top_k(counts, ["mentions"], ["vehicle_type", "severity"], k).select(
        "vehicle_type", "severity", "mentions"
    )


def top_vehicles(crashes: DataFrame, label: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicle types mentioned most in crashes with one label."""
    mentions = _labelled_vehicles(crashes, [label])
    counts = count_by(mentions, ["vehicle_type", "severity"], "mentions")
    return top_k(counts, ["mentions"], ["vehicle_type"], k).select(
        "vehicle_type", "severity", "mentions"
    )


def top_factors(
    crashes: DataFrame, k: int = 5, exclude: tuple[str, ...] = ("", UNSPECIFIED_FACTOR)
) -> DataFrame:
    """The ``k`` factors mentioned most across all slots; each slot counts."""
    mentions = melt_slots(crashes, FACTOR_COLUMNS, [], "factor").where(
        ~F.col("factor").isin(*exclude)
    )
    return top_k(count_by(mentions, ["factor"], "mentions"), ["mentions"], ["factor"], k)


def common_factors(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The export notebook's factor list: rows with an id, only 'Unspecified'
    left out, so an empty factor counts."""
    return top_factors(drop_null_keys(crashes), k, exclude=(UNSPECIFIED_FACTOR,))


def top_factors_per_borough(crashes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` leading factors in each borough, ranked 1..k, ties by factor."""
    rows = crashes.where(
        F.col("borough").isNotNull() & (F.col("borough") != PLACEHOLDER_BOROUGH)
    )
    mentions = melt_slots(rows, FACTOR_COLUMNS, ["borough"], "factor").where(
        ~F.col("factor").isin("", UNSPECIFIED_FACTOR)
    )
    counts = count_by(mentions, ["borough", "factor"], "mentions")
    return top_k_per_group(counts, ["borough"], ["mentions"], ["factor"], k).select(
        "borough", "factor", "mentions", F.col("rank").cast("int").alias("rank")
    )


def vehicle_pair_counts(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest (first, second) vehicle pairs, in slot order."""
    pairs = crashes.dropna(subset=["vehicle_type_code1", "vehicle_type_code2"]).select(
        F.col("vehicle_type_code1").alias("vehicle_1"),
        F.col("vehicle_type_code2").alias("vehicle_2"),
    )
    return top_k(count_by(pairs, ["vehicle_1", "vehicle_2"]), ["crashes"], ["vehicle_1", "vehicle_2"], k)


def vehicle_fatality_rates(crashes: DataFrame) -> DataFrame:
    """Per vehicle type: crashes involving it (once per crash), fatal ones, share.

    Repeats within a crash are removed inside the row, so the only shuffle is
    the final aggregation.
    """
    rows = typed_counts(crashes).select(
        (severity("any_casualty") == FATALITY).alias("fatal"),
        F.explode(distinct_slot_values(VEHICLE_COLUMNS)).alias("vehicle_type"),
    )
    sums = rows.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("crashes"), count_if(F.col("fatal")).alias("fatal_crashes")
    )
    return sums.withColumn(
        "fatal_pct", F.col("fatal_crashes").cast("double") * 100.0 / F.col("crashes")
    )


VEHICLE_MENTIONS_SQL = f"""
SELECT collision_id, CAST(slot AS INTEGER) AS slot, vehicle_type
FROM ({sql_slots(VEHICLES, 'vehicle_type')}) WHERE vehicle_type IS NOT NULL
"""

FACTOR_MENTIONS_SQL = f"""
SELECT collision_id, CAST(slot AS INTEGER) AS slot, factor
FROM ({sql_slots(FACTORS, 'factor')}) WHERE factor IS NOT NULL
"""

_SEV_VEHICLES = " UNION ALL ".join(
    f"SELECT sev AS severity, {v} AS vehicle_type FROM s" for v in VEHICLES
)


def _vehicle_sql(labels: str, keys: str, k: int) -> str:
    return f"""
WITH s AS (SELECT {sql_severity('any_casualty')} AS sev, * FROM crash_reports)
SELECT vehicle_type, severity, count(*) AS mentions
FROM ({_SEV_VEHICLES})
WHERE severity IN ({labels}) AND vehicle_type IS NOT NULL AND vehicle_type <> 'UNKNOWN'
GROUP BY 1, 2 ORDER BY mentions DESC, {keys} LIMIT {k}
"""


VEHICLE_SEVERITY_SQL = _vehicle_sql("'Fatality', 'Serious Injury'", "vehicle_type, severity", 10)
TOP_VEHICLES_INJURY_SQL = _vehicle_sql("'Serious Injury'", "vehicle_type", 10)
TOP_VEHICLES_FATAL_SQL = _vehicle_sql("'Fatality'", "vehicle_type", 10)

TOP_FACTORS_SQL = f"""
SELECT factor, count(*) AS mentions FROM ({sql_slots(FACTORS, 'factor')})
WHERE factor IS NOT NULL AND factor <> '' AND factor <> 'Unspecified'
GROUP BY 1 ORDER BY mentions DESC, factor LIMIT 5
"""

COMMON_FACTORS_SQL = f"""
SELECT factor, count(*) AS mentions FROM ({sql_slots(FACTORS, 'factor')})
WHERE collision_id IS NOT NULL AND factor IS NOT NULL AND factor <> 'Unspecified'
GROUP BY 1 ORDER BY mentions DESC, factor LIMIT 10
"""

TOP_FACTORS_PER_BOROUGH_SQL = f"""
WITH m AS ({sql_slots(FACTORS, 'factor', 'borough')}),
c AS (SELECT borough, factor, count(*) AS mentions FROM m
      WHERE borough IS NOT NULL AND borough <> '0' AND factor IS NOT NULL
        AND factor <> '' AND factor <> 'Unspecified' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY mentions DESC, factor) AS INTEGER) AS rank FROM c)
SELECT borough, factor, mentions, rank FROM r WHERE rank <= 3
"""

VEHICLE_PAIR_COUNTS_SQL = """
SELECT vehicle_type_code1 AS vehicle_1, vehicle_type_code2 AS vehicle_2, count(*) AS crashes
FROM crash_reports WHERE vehicle_type_code1 IS NOT NULL AND vehicle_type_code2 IS NOT NULL
GROUP BY 1, 2 ORDER BY crashes DESC, vehicle_1, vehicle_2 LIMIT 10
"""

_ROW_VEHICLES = " UNION ALL ".join(f"SELECT rid, fatal, {v} AS vehicle_type FROM b" for v in VEHICLES)
VEHICLE_FATALITY_RATES_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS rid,
                  {sql_severity('any_casualty')} = 'Fatality' AS fatal, * FROM crash_reports),
d AS (SELECT DISTINCT rid, fatal, vehicle_type FROM ({_ROW_VEHICLES}) WHERE vehicle_type IS NOT NULL)
SELECT vehicle_type, count(*) AS crashes, count(*) FILTER (WHERE fatal) AS fatal_crashes,
       100.0 * count(*) FILTER (WHERE fatal) / count(*) AS fatal_pct
FROM d GROUP BY 1
"""
