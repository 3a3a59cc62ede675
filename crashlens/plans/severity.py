"""How bad crashes are: severity labels, cohorts, speeding and factor impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import sum_or_zero
from crashlens.functions.parsing import to_int
from crashlens.functions.severity import (
    has_factor,
    involves_vulnerable,
    severity,
    severity_category,
    speeding_flag,
    total_fatalities,
    total_injuries,
    vehicle_only,
)
from crashlens.operators.cleaning import cast_columns, drop_null_keys
from crashlens.operators.ranking import count_by, ranked
from crashlens.operators.reshape import distinct_slot_values
from crashlens.plans.sqltext import (
    FACTORS,
    INJURED,
    KILLED,
    VULNERABLE,
    sql_all,
    sql_any,
    sql_category,
    sql_int,
    sql_severity,
    sql_speeding,
    sql_total,
)
from crashlens.schema import COUNT_COLUMNS, FACTOR_COLUMNS, SEVERE_LABELS, UNSAFE_SPEED, UNSPECIFIED_FACTOR


def typed_counts(crashes: DataFrame) -> DataFrame:
    """The export with its eight counts as integers (NULL if not an integer)."""
    return cast_columns(crashes, COUNT_COLUMNS, "int")


def by_severity(crashes: DataFrame, rule: str = "any_casualty") -> DataFrame:
    """Crashes per severity label under ``rule``, most first."""
    labelled = typed_counts(crashes).select(severity(rule).alias("severity"))
    return ranked(count_by(labelled, ["severity"]), ["crashes"], ["severity"])


def severity_labels(crashes: DataFrame) -> DataFrame:
    """Per crash with an id: the three labels, curated totals and speeding flag."""
    typed = typed_counts(drop_null_keys(crashes))
    return typed.select(
        "collision_id",
        severity("persons").alias("severity_persons"),
        severity("any_injury").alias("severity_any_injury"),
        severity("any_casualty").alias("severity_final"),
        total_injuries().alias("total_injuries"),
        total_fatalities().alias("total_fatalities"),
        severity_category(total_injuries(), total_fatalities()).alias("severity_category"),
        speeding_flag().alias("speeding_related"),
    )


def cohort_casualties(crashes: DataFrame, cohort: str = "vulnerable") -> DataFrame:
    """Persons injured and killed over one cohort of crashes, as one row.

    ``vulnerable``: a pedestrian or cyclist count is > 0. ``vehicle_only``: all
    four are exactly 0. The two are not complements; a NULL count with no
    positive one is in neither. Sums are NULL when nothing was summed.
    """
    condition = involves_vulnerable() if cohort == "vulnerable" else vehicle_only()
    return casualty_sums(typed_counts(crashes).where(condition))


def severe(crashes: DataFrame) -> DataFrame:
    """Crashes labelled Fatality or Serious Injury by the final rule, counts typed."""
    return typed_counts(crashes).where(severity("any_casualty").isin(*SEVERE_LABELS))


def casualty_sums(crashes: DataFrame, *keys: str) -> DataFrame:
    """Persons injured and killed, overall or per key; NULL counts skipped, a
    sum with nothing to add is NULL."""
    typed = typed_counts(crashes)
    sums = [
        F.sum("number_of_persons_injured").cast("bigint").alias("injuries"),
        F.sum("number_of_persons_killed").cast("bigint").alias("fatalities"),
    ]
    return typed.groupBy(*keys).agg(*sums) if keys else typed.agg(*sums)


def factor_impact(crashes: DataFrame, value: str = UNSAFE_SPEED, rate: bool = False) -> DataFrame:
    """Deaths and crashes with an id, by whether a factor slot is exactly
    ``value`` (speeding by default); most deaths first.

    With ``rate`` adds deaths per hundred crashes.
    """
    rows = crashes.select(
        has_factor(value).alias("speeding_related"),
        to_int("number_of_persons_killed").alias("killed"),
        "collision_id",
    )
    sums = rows.groupBy("speeding_related").agg(
        F.sum("killed").cast("bigint").alias("fatalities"),
        F.count("collision_id").alias("crashes"),
    )
    if rate:
        sums = sums.withColumn(
            "fatality_pct",
            F.try_divide(F.col("fatalities").cast("double") * 100.0, F.col("crashes")),
        )
    return ranked(sums, ["fatalities"], ["speeding_related"])


def factor_fatality_rates(crashes: DataFrame) -> DataFrame:
    """Per contributing factor: crashes citing it, injured, killed, deaths per 100.

    A crash citing a factor in two slots counts once for it. NULL, empty and
    'Unspecified' are not factors.
    """
    cited = crashes.select(
        to_int("number_of_persons_injured").alias("injured"),
        to_int("number_of_persons_killed").alias("killed"),
        F.explode(distinct_slot_values(FACTOR_COLUMNS, ["", UNSPECIFIED_FACTOR])).alias("factor"),
    )
    sums = cited.groupBy("factor").agg(
        F.count(F.lit(1)).alias("crashes"),
        sum_or_zero("injured").alias("injured"),
        sum_or_zero("killed").alias("killed"),
    )
    return sums.withColumn(
        "fatality_pct", F.col("killed").cast("double") * 100.0 / F.col("crashes")
    )


def _sev_sql(rule: str) -> str:
    return f"""
SELECT {sql_severity(rule)} AS severity, count(*) AS crashes
FROM crash_reports GROUP BY 1 ORDER BY crashes DESC, severity
"""


SEVERITY_COUNTS_PERSONS_SQL = _sev_sql("persons")
SEVERITY_COUNTS_ANY_INJURY_SQL = _sev_sql("any_injury")
SEVERITY_COUNTS_SQL = _sev_sql("any_casualty")

CRASH_SEVERITY_LABELS_SQL = f"""
SELECT collision_id,
       {sql_severity('persons')} AS severity_persons,
       {sql_severity('any_injury')} AS severity_any_injury,
       {sql_severity('any_casualty')} AS severity_final,
       {sql_total(INJURED)} AS total_injuries,
       {sql_total(KILLED)} AS total_fatalities,
       {sql_category(sql_total(INJURED), sql_total(KILLED))} AS severity_category,
       {sql_speeding()} AS speeding_related
FROM crash_reports WHERE collision_id IS NOT NULL
"""

VULNERABLE_CASUALTIES_SQL = f"""
SELECT CAST(sum({sql_int('number_of_persons_injured')}) AS BIGINT) AS injuries,
       CAST(sum({sql_int('number_of_persons_killed')}) AS BIGINT) AS fatalities
FROM crash_reports WHERE {sql_any([f'{sql_int(c)} > 0' for c in VULNERABLE])}
"""

VEHICLE_ONLY_CASUALTIES_SQL = f"""
SELECT CAST(sum({sql_int('number_of_persons_injured')}) AS BIGINT) AS injuries,
       CAST(sum({sql_int('number_of_persons_killed')}) AS BIGINT) AS fatalities
FROM crash_reports WHERE {sql_all([f'{sql_int(c)} = 0' for c in VULNERABLE])}
"""

SPEEDING_FATALITIES_SQL = f"""
SELECT {sql_speeding()} AS speeding_related,
       CAST(sum({sql_int('number_of_persons_killed')}) AS BIGINT) AS fatalities,
       count(collision_id) AS crashes
FROM crash_reports GROUP BY 1 ORDER BY fatalities DESC, speeding_related
"""

SPEEDING_FATALITY_RATE_SQL = f"""
SELECT speeding_related, fatalities, crashes,
       CASE WHEN crashes = 0 THEN NULL ELSE 100.0 * fatalities / crashes END AS fatality_pct
FROM ({SPEEDING_FATALITIES_SQL}) ORDER BY fatalities DESC, speeding_related
"""

_FACTOR_ROWS = " UNION ALL ".join(
    f"SELECT rid, inj, kil, {f} AS factor FROM base" for f in FACTORS
)
FACTOR_FATALITY_RATES_SQL = f"""
WITH base AS (
  SELECT row_number() OVER () AS rid,
         {sql_int('number_of_persons_injured')} AS inj,
         {sql_int('number_of_persons_killed')} AS kil, *
  FROM crash_reports
), cited AS (
  SELECT DISTINCT rid, inj, kil, factor FROM ({_FACTOR_ROWS})
  WHERE factor IS NOT NULL AND factor <> '' AND factor <> 'Unspecified'
)
SELECT factor, count(*) AS crashes,
       CAST(coalesce(sum(inj), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum(kil), 0) AS BIGINT) AS killed,
       100.0 * coalesce(sum(kil), 0) / count(*) AS fatality_pct
FROM cited GROUP BY factor
"""
