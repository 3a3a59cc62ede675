"""Reports and checks over the loaded curated table.

The warehouse table has no key: a rerun after a failed cursor write appends
some rows twice, and ids may be NULL. Reports count rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.calendar import calendar_columns
from crashlens.functions.common import count_if
from crashlens.functions.severity import severity_category, total_fatalities, total_injuries
from crashlens.plans.feed import FEED_LOCATION_SQL
from crashlens.plans.sqltext import sql_category, sql_curated, sql_dow, sql_iso_date, sql_time_of_day, sql_total
from crashlens.schema import CURATED_COLUMNS, DERIVED_COLUMNS, INJURED_COLUMNS, KILLED_COLUMNS


def duplicate_ids(loaded: DataFrame) -> DataFrame:
    """Ids loaded more than once, with their row count and whether all their
    rows are identical.

    Rows are first counted per distinct row, then per id: two partial
    aggregations, so no id's rows are ever gathered in one task.
    """
    per_row = (
        loaded.where(F.col("collision_id").isNotNull())
        .groupBy(*CURATED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_row.groupBy("collision_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_id.where(F.col("copies") > 1).select(
        "collision_id", "copies", (F.col("_variants") == 1).alias("identical")
    )


def reconciliation(loaded: DataFrame, newest: DataFrame, cursor: str) -> DataFrame:
    """Every crash of the table or the feed, and how the two agree on it.

    ``newest`` holds the feed's newest version of each crash. A crash in both is
    ``current``, or ``outdated`` with the names of the columns in which a stored
    row differs (NULL equal to NULL). One that only the table has is
    ``warehouse_only``; one that only the feed has is ``pending`` if it is dated
    after the cursor and else ``missed``.

    Copies of a stored row are counted together before they meet the feed, so a
    crash that was loaded very often costs the join one row for each different one.
    """
    stored = loaded.where(F.col("collision_id").isNotNull()).groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    others = [c for c in CURATED_COLUMNS if c != "collision_id"]
    both = stored.select("collision_id", "n", F.struct(*others).alias("stored")).join(
        newest.select("collision_id", F.struct(*others).alias("fed")), "collision_id", "full"
    )
    differs = [F.max(~F.col(f"stored.{c}").eqNullSafe(F.col(f"fed.{c}"))).alias(f"_{i}") for i, c in enumerate(others)]
    crashes = both.groupBy("collision_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("warehouse_rows"),
        F.max(F.col("fed").isNotNull()).alias("fed"),
        F.max("fed.crash_date").alias("day"),
        *differs,
    )
    in_both = F.col("fed") & (F.col("warehouse_rows") > 0)
    names = F.array_compact(F.array(*[F.when(in_both & F.col(f"_{i}"), F.lit(c)) for i, c in enumerate(others)]))
    status = (
        F.when(~F.col("fed"), "warehouse_only")
        .when(F.size("changed_columns") > 0, "outdated")
        .when(F.col("warehouse_rows") > 0, "current")
        .when(F.col("day") > F.to_date(F.lit(cursor)), "pending")
        .otherwise("missed")
    )
    listed = crashes.withColumn("changed_columns", names)
    return listed.select("collision_id", status.alias("status"), "warehouse_rows", "changed_columns")


def _casualty_sums() -> list:
    return [
        F.count(F.lit(1)).alias("crashes"),
        F.sum("total_injuries").cast("bigint").alias("injuries"),
        F.sum("total_fatalities").cast("bigint").alias("fatalities"),
    ]


def time_of_day_counts(loaded: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths per stored time-of-day band."""
    return loaded.groupBy("time_of_day").agg(*_casualty_sums())


def severity_by_borough(loaded: DataFrame) -> DataFrame:
    """Crashes per borough (NULL a group) and stored severity category."""
    return loaded.groupBy("borough", "severity_category").agg(F.count(F.lit(1)).alias("crashes"))


def weekend_counts(loaded: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths by the stored weekend flag."""
    return loaded.groupBy("is_weekend").agg(*_casualty_sums())


def daily_summary(loaded: DataFrame) -> DataFrame:
    """Per stored crash date: crashes, injuries, deaths, Severe crashes."""
    return loaded.groupBy("crash_date").agg(
        *_casualty_sums(), count_if(F.col("severity_category") == "Severe").alias("severe")
    )


def cursor_consistency(loaded: DataFrame, cursor: str) -> DataFrame:
    """One row comparing the stored cursor with what the table holds.

    Rows are grouped once by all 38 columns; total rows, distinct rows, rows
    after the cursor and the latest date all come from that one aggregation.
    """
    stored = F.to_date(F.lit(cursor))
    per_row = loaded.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    summary = per_row.agg(
        F.max("crash_date").alias("max_loaded_date"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("crash_date") > stored, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_after_cursor"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return summary.select(
        stored.alias("stored_cursor"),
        "max_loaded_date",
        "total_rows",
        "rows_after_cursor",
        (F.col("total_rows") - F.col("_distinct")).alias("repeated_rows"),
    )


def expected_derived(loaded: DataFrame) -> dict:
    """The derived columns recomputed by the curation rules from stored ones."""
    return {
        **calendar_columns("crash_timestamp"),
        "total_injuries": total_injuries(),
        "total_fatalities": total_fatalities(),
        "severity_category": severity_category(total_injuries(), total_fatalities()),
    }


def rule_violations(loaded: DataFrame) -> DataFrame:
    """One row per stored row and derived column whose value differs from the
    recomputed one (NULL equal to NULL); values shown as text."""
    expected = expected_derived(loaded)
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("stored"),
                expected[c].cast("string").alias("expected"),
                (~F.col(c).eqNullSafe(expected[c])).alias("differs"),
            )
            for c in DERIVED_COLUMNS
        ]
    )
    return (
        loaded.select("collision_id", F.inline(checks))
        .where("differs")
        .select("collision_id", "column_name", "stored", "expected")
    )


WAREHOUSE_DUPLICATE_IDS_SQL = f"""
WITH r AS (SELECT {', '.join(CURATED_COLUMNS)}, count(*) AS n FROM warehouse_collisions
           WHERE collision_id IS NOT NULL GROUP BY ALL)
SELECT collision_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM r GROUP BY collision_id HAVING sum(n) > 1
"""

CURATED_TIME_OF_DAY_COUNTS_SQL = """
SELECT time_of_day, count(*) AS crashes, CAST(sum(total_injuries) AS BIGINT) AS injuries,
       CAST(sum(total_fatalities) AS BIGINT) AS fatalities
FROM warehouse_collisions GROUP BY 1
"""

CURATED_SEVERITY_BY_BOROUGH_SQL = """
SELECT borough, severity_category, count(*) AS crashes FROM warehouse_collisions GROUP BY 1, 2
"""

CURATED_WEEKEND_COUNTS_SQL = """
SELECT is_weekend, count(*) AS crashes, CAST(sum(total_injuries) AS BIGINT) AS injuries,
       CAST(sum(total_fatalities) AS BIGINT) AS fatalities
FROM warehouse_collisions GROUP BY 1
"""

CURATED_DAILY_SUMMARY_SQL = """
SELECT crash_date, count(*) AS crashes, CAST(sum(total_injuries) AS BIGINT) AS injuries,
       CAST(sum(total_fatalities) AS BIGINT) AS fatalities,
       count(*) FILTER (WHERE severity_category = 'Severe') AS severe
FROM warehouse_collisions GROUP BY 1
"""

CURSOR_CONSISTENCY_SQL = f"""
SELECT CAST(s.last_collision_date AS DATE) AS stored_cursor,
       (SELECT max(crash_date) FROM warehouse_collisions) AS max_loaded_date,
       (SELECT count(*) FROM warehouse_collisions) AS total_rows,
       (SELECT count(*) FROM warehouse_collisions WHERE crash_date > CAST(s.last_collision_date AS DATE)) AS rows_after_cursor,
       (SELECT count(*) FROM warehouse_collisions)
         - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(CURATED_COLUMNS)} FROM warehouse_collisions)) AS repeated_rows
FROM load_state s
"""

_H = "CAST(hour(crash_timestamp) AS INTEGER)"
_EXPECTED_SQL = {
    "year": "CAST(year(crash_timestamp) AS INTEGER)",
    "month": "CAST(month(crash_timestamp) AS INTEGER)",
    "day_of_week": sql_dow("crash_timestamp"),
    "is_weekend": f"coalesce({sql_dow('crash_timestamp')} IN (1, 7), false)",
    "time_of_day": sql_time_of_day(_H),
    "total_injuries": sql_total(INJURED_COLUMNS, typed=True),
    "total_fatalities": sql_total(KILLED_COLUMNS, typed=True),
    "severity_category": sql_category(sql_total(INJURED_COLUMNS, typed=True), sql_total(KILLED_COLUMNS, typed=True)),
}
CURATED_RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT collision_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS stored, "
    f"CAST({e} AS VARCHAR) AS expected FROM warehouse_collisions WHERE {c} IS DISTINCT FROM ({e})"
    for c, e in _EXPECTED_SQL.items()
)

_VERSIONS = sql_curated("feed_pages", sql_iso_date("crash_date"), FEED_LOCATION_SQL, extra="fetched_at AS _t, file_name AS _f, row_no AS _r")
_FED = f"SELECT * EXCLUDE (_t, _f, _r) FROM (SELECT * FROM ({_VERSIONS}) WHERE collision_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY _t DESC, _f DESC, _r DESC) = 1)"
_OTHERS = [c for c in CURATED_COLUMNS if c != "collision_id"]
_DIFFERS = ", ".join(f"CASE WHEN w.in_table AND f.in_feed AND bool_or(w.{c} IS DISTINCT FROM f.{c}) THEN '{c}' END" for c in _OTHERS)

WAREHOUSE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT *, true AS in_feed FROM ({_FED})),
w AS (SELECT *, true AS in_table FROM warehouse_collisions WHERE collision_id IS NOT NULL),
j AS (
  SELECT coalesce(w.collision_id, f.collision_id) AS collision_id, count(in_table) AS warehouse_rows,
         bool_or(in_feed) AS fed, max(f.crash_date) AS day,
         list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS changed_columns
  FROM w FULL JOIN f ON w.collision_id = f.collision_id GROUP BY 1, in_table, in_feed
)
SELECT collision_id,
       CASE WHEN fed IS NULL THEN 'warehouse_only' WHEN len(changed_columns) > 0 THEN 'outdated' WHEN warehouse_rows > 0 THEN 'current'
            WHEN day > (SELECT CAST(last_collision_date AS DATE) FROM load_state) THEN 'pending' ELSE 'missed' END AS status,
       warehouse_rows, changed_columns
FROM j
"""
