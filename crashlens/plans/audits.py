"""Data-quality audits of the raw export.

Audits run on the raw table before any row is dropped, and never remove
anything themselves: they list what a cleaning step would act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import any_of, plus
from crashlens.functions.parsing import is_bad_double, is_bad_int, is_valid_time, to_double, to_int, us_date
from crashlens.functions.text import is_blank
from crashlens.operators.ranking import count_by
from crashlens.operators.rows import distinct_rows, surplus_rows
from crashlens.plans.sqltext import (
    COUNTS,
    INJURED,
    KILLED,
    sql_double,
    sql_hour,
    sql_int,
    sql_us_date,
)
from crashlens.schema import COUNT_COLUMNS, INJURED_COLUMNS, KILLED_COLUMNS, RAW_COLUMNS

__all__ = ["distinct_rows", "surplus_rows"]

AUDITED_NULL_FIELDS = ["collision_id", "crash_date", "crash_time"]
INTEGER_COLUMNS = ["collision_id", *COUNT_COLUMNS]
NUMBER_COLUMNS = ["latitude", "longitude"]


def duplicate_keys(df: DataFrame, key: str = "collision_id") -> DataFrame:
    """Keys on more than one row, with their row count; NULL keys are one group."""
    return count_by(df, [key], "copies").where(F.col("copies") > 1)


def null_rows(df: DataFrame, fields: list[str] = AUDITED_NULL_FIELDS) -> DataFrame:
    """One row per input row and per listed field that is NULL in it.

    A single pass: each row emits the names of its NULL fields through an
    array, so a row missing two fields appears twice.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull()
    )
    return df.select(
        F.explode(missing).alias("field"), "collision_id", "crash_date", "crash_time", "borough"
    )


def _uncastable(column: str, value):
    if column in INTEGER_COLUMNS:
        return is_bad_int(value)
    if column in NUMBER_COLUMNS:
        return is_bad_double(value)
    if column == "crash_date":
        return value.isNotNull() & us_date(value).isNull()
    return None


def column_profile(df: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Per column: rows, NULL cells, blank cells, distinct texts, uncastable cells.

    The table is unpivoted to (column, value) and counted per distinct pair
    first; every measure is then a sum over those pairs. One shuffle carries
    each distinct value of each column once per task, where 29 separate
    distinct counts would expand the data 29 times.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    bad = None
    for c in columns:
        check = _uncastable(c, F.col("value"))
        if check is None:
            continue
        cond = (F.col("column_name") == c) & check
        bad = cond if bad is None else bad | cond
    checked = [c for c in columns if _uncastable(c, F.col("value")) is not None]
    flagged = pairs.withColumn("_bad", F.coalesce(bad, F.lit(False)))
    profile = flagged.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_values"),
        F.sum(F.when(is_blank("value"), F.col("n")).otherwise(0)).cast("bigint").alias("blank_values"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("_bad"), F.col("n")).otherwise(0)).cast("bigint").alias("uncastable"),
    )
    return profile.withColumn(
        "uncastable", F.when(F.col("column_name").isin(*checked), F.col("uncastable"))
    )


def casualty_consistency(df: DataFrame) -> DataFrame:
    """Crashes with an id whose persons count differs from the sum of the three
    category counts, per kind ('injured', 'killed'), when all four are known."""
    rows = df.where(F.col("collision_id").isNotNull()).select(
        "collision_id",
        F.explode(
            F.array(
                F.struct(
                    F.lit("injured").alias("kind"),
                    to_int(INJURED_COLUMNS[0]).alias("persons"),
                    plus([to_int(c) for c in INJURED_COLUMNS[1:]]).alias("categories"),
                ),
                F.struct(
                    F.lit("killed").alias("kind"),
                    to_int(KILLED_COLUMNS[0]).alias("persons"),
                    plus([to_int(c) for c in KILLED_COLUMNS[1:]]).alias("categories"),
                ),
            )
        ).alias("k"),
    ).select("collision_id", "k.*")
    return rows.where(F.col("persons") != F.col("categories"))


def export_violations(df: DataFrame) -> DataFrame:
    """One row per export line and broken rule; copies give copies.

    Rules: ``null_id``, ``bad_id``, ``bad_date`` (NULL or not MM/dd/yyyy),
    ``bad_time`` (NULL or not H:mm with hour 0-23, minute 0-59),
    ``bad_count``, ``placeholder_borough`` (exactly '0') and ``origin_point``
    (both coordinates equal 0).
    """
    rules = {
        "null_id": F.col("collision_id").isNull(),
        "bad_id": is_bad_int("collision_id"),
        "bad_date": us_date("crash_date").isNull(),
        "bad_time": ~is_valid_time("crash_time"),
        "bad_count": any_of([is_bad_int(c) for c in COUNT_COLUMNS]),
        "placeholder_borough": F.coalesce(F.col("borough") == "0", F.lit(False)),
        "origin_point": F.coalesce(
            (to_double("latitude") == 0) & (to_double("longitude") == 0), F.lit(False)
        ),
    }
    return with_reasons(df, rules)


def with_reasons(df: DataFrame, rules: dict) -> DataFrame:
    """Input rows with a ``reason`` column, one row per rule that is true."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("reason", F.explode(reasons))


AUDIT_SURPLUS_ROWS_SQL = f"""
WITH c AS (SELECT {', '.join(RAW_COLUMNS)}, count(*) AS n FROM crash_reports GROUP BY ALL)
SELECT {', '.join(RAW_COLUMNS)} FROM c, range(1, c.n) r(i)
"""

DISTINCT_CRASH_ROWS_SQL = "SELECT DISTINCT * FROM crash_reports"

AUDIT_DUPLICATE_KEYS_SQL = """
SELECT collision_id, count(*) AS copies FROM crash_reports GROUP BY 1 HAVING count(*) > 1
"""

AUDIT_NULL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, collision_id, crash_date, crash_time, borough FROM crash_reports WHERE {f} IS NULL"
    for f in AUDITED_NULL_FIELDS
)


def _profile_sql(c: str) -> str:
    if c in INTEGER_COLUMNS:
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_int(c, 'BIGINT')} IS NULL)"
    elif c in NUMBER_COLUMNS:
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_double(c)} IS NULL)"
    elif c == "crash_date":
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_us_date(c)} IS NULL)"
    else:
        bad = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_values, "
        f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blank_values, "
        f"count(DISTINCT {c}) AS distinct_values, CAST({bad} AS BIGINT) AS uncastable FROM crash_reports"
    )


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in RAW_COLUMNS)

CASUALTY_CONSISTENCY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT collision_id, '{kind}' AS kind, {sql_int(cols[0])} AS persons,
       {' + '.join(sql_int(x) for x in cols[1:])} AS categories
FROM crash_reports WHERE collision_id IS NOT NULL
  AND {sql_int(cols[0])} <> ({' + '.join(sql_int(x) for x in cols[1:])})"""
    for kind, cols in (("injured", INJURED), ("killed", KILLED))
)

_EXPORT_RULES = {
    "null_id": "collision_id IS NULL",
    "bad_id": f"collision_id IS NOT NULL AND {sql_int('collision_id', 'BIGINT')} IS NULL",
    "bad_date": f"{sql_us_date('crash_date')} IS NULL",
    "bad_time": f"{sql_hour('crash_time')} IS NULL",
    "bad_count": "(" + " OR ".join(f"({c} IS NOT NULL AND {sql_int(c, 'BIGINT')} IS NULL)" for c in COUNTS) + ")",
    "placeholder_borough": "borough = '0'",
    "origin_point": f"({sql_double('latitude')} = 0 AND {sql_double('longitude')} = 0)",
}
QUARANTINE_EXPORT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS reason, collision_id, crash_date, crash_time FROM crash_reports WHERE coalesce({cond}, false)"
    for name, cond in _EXPORT_RULES.items()
)
