"""When crashes happen: hours, days, months, years and rolling trends.

Calendar parts come from the ``MM/dd/yyyy`` date, so a bad time never hides
the day; only the hour needs the full timestamp. The export reports here see
only rows with an id, as the cleaned export does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.common import count_if, sum_or_zero
from crashlens.functions.parsing import to_int, us_date, wall_clock
from crashlens.functions.severity import is_severe, severity
from crashlens.operators.cleaning import cast_columns, drop_null_keys
from crashlens.operators.ranking import count_by, ranked
from crashlens.plans.sqltext import sql_dow, sql_int, sql_severity, sql_timestamp, sql_us_date
from crashlens.schema import BOROUGHS, COUNT_COLUMNS
from crashlens.workspace import cut_lineage

PERIODS = ("hour", "month", "year", "day_of_week")


def _dated(crashes: DataFrame) -> DataFrame:
    """Rows with an id, with ``_date`` parsed from the export's date text."""
    return drop_null_keys(crashes).withColumn("_date", us_date("crash_date"))


def period_column(period: str):
    """Calendar key of a dated row: the hour from the timestamp, others from the date."""
    if period == "hour":
        return F.hour(wall_clock("_date", "crash_time"))
    if period == "month":
        return F.month("_date")
    if period == "year":
        return F.year("_date")
    if period == "day_of_week":
        return F.dayofweek("_date")
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def by_period(crashes: DataFrame, period: str) -> DataFrame:
    """Crashes per calendar key; NULL is a group.

    Hours are ordered by crashes, most first; months, years and days in
    calendar order with NULL first.
    """
    keyed = _dated(crashes).select(period_column(period).alias(period))
    counts = count_by(keyed, [period])
    if period == "hour":
        return ranked(counts, ["crashes"], [period])
    return counts.orderBy(F.col(period).asc_nulls_first())


def weekend_weekday_counts(crashes: DataFrame) -> DataFrame:
    """Crashes, distinct crash dates and crashes per date, weekend vs weekday.

    Aggregated per date first, so the distinct-date count only ever sees one
    row per date.
    """
    per_date = (
        _dated(crashes)
        .where(F.col("_date").isNotNull())
        .groupBy("_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    typed = per_date.withColumn(
        "day_type",
        F.when(F.dayofweek("_date").isin(1, 7), "weekend").otherwise("weekday"),
    )
    sums = typed.groupBy("day_type").agg(
        F.sum("n").cast("bigint").alias("crashes"), F.count(F.lit(1)).alias("days")
    )
    return sums.withColumn("per_day", F.col("crashes").cast("double") / F.col("days"))


def hour_weekday_matrix(crashes: DataFrame) -> DataFrame:
    """Crashes for each of the 7 x 24 (day of week, hour) cells, 0 where none.

    Both sides of the final join are bounded by the 168 cells (the counts have
    one row per cell at most), so the counts are broadcast.
    """
    keyed = _dated(crashes).select(
        F.dayofweek("_date").alias("day_of_week"),
        F.hour(wall_clock("_date", "crash_time")).alias("hour"),
    )
    counts = count_by(keyed.dropna(), ["day_of_week", "hour"])
    spark = crashes.sparkSession
    grid = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_of_week"))
        .select("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    return (
        grid.join(F.broadcast(counts), ["day_of_week", "hour"], "left")
        .select(
            "day_of_week", "hour", F.coalesce(F.col("crashes"), F.lit(0)).cast("bigint").alias("crashes")
        )
        .orderBy("day_of_week", "hour")
    )


def borough_days(crashes: DataFrame) -> DataFrame:
    """Qualifying rows for borough trends: an id, a valid date and one of the
    five borough labels exactly as the export writes them."""
    return (
        _dated(crashes)
        .where(F.col("_date").isNotNull() & F.col("borough").isin(*BOROUGHS))
        .withColumnRenamed("_date", "day")
    )


def daily_borough_counts(crashes: DataFrame) -> DataFrame:
    """Crashes, injured and killed per crash date and borough."""
    rows = borough_days(crashes).select(
        F.col("day").alias("crash_date"),
        "borough",
        to_int("number_of_persons_injured").alias("injured"),
        to_int("number_of_persons_killed").alias("killed"),
    )
    return rows.groupBy("crash_date", "borough").agg(
        F.count(F.lit(1)).alias("crashes"),
        sum_or_zero("injured").alias("injured"),
        sum_or_zero("killed").alias("killed"),
    )


def rolling_7day_borough_counts(crashes: DataFrame, days: int = 7) -> DataFrame:
    """For each borough and every date in the covered range: crashes that day
    and over the ``days`` days ending that day.

    The data is first reduced to one row per (borough, date); a calendar of
    every date in range is generated from the one-row min/max of those stored
    counts, so the crashes are read once and the window
    runs over at most five boroughs times the number of days, whatever the
    number of crashes.
    """
    daily = cut_lineage(count_by(borough_days(crashes).select("borough", "day"), ["borough", "day"], "n"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = (
        span.where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("day"))
        .select(F.explode(F.array(*[F.lit(b) for b in BOROUGHS])).alias("borough"), "day")
    )
    filled = calendar.join(daily, ["borough", "day"], "left").withColumn(
        "crashes_day", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    # A calendar row per day makes a row-based frame equal to a day-based one.
    w = Window.partitionBy("borough").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.select(
        "borough", "day", "crashes_day", F.sum("crashes_day").over(w).cast("bigint").alias("crashes_7d")
    )


def yearly_borough_change(crashes: DataFrame) -> DataFrame:
    """Crashes per borough and year, with the previous calendar year's count and
    the change in percent (NULL when the previous year had none)."""
    yearly = count_by(
        borough_days(crashes).select("borough", F.year("day").alias("year")), ["borough", "year"]
    )
    year_before = Window.partitionBy("borough").orderBy("year").rangeBetween(-1, -1)
    joined = yearly.withColumn("prev_crashes", F.max("crashes").over(year_before))
    return joined.withColumn(
        "change_pct",
        (F.col("crashes") - F.col("prev_crashes")).cast("double") * 100.0 / F.col("prev_crashes"),
    ).select("borough", "year", "crashes", "prev_crashes", "change_pct")


def casualty_sums_by_year(crashes: DataFrame) -> DataFrame:
    """Crashes, persons injured and killed, severe crashes and their share, per year.

    Crashes without a valid date form one group with a NULL year. A sum is NULL
    when no crash of the year has a count.
    """
    rows = cast_columns(_dated(crashes), COUNT_COLUMNS, "int")
    yearly = rows.groupBy(F.year("_date").alias("year")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("number_of_persons_injured").alias("injured"),
        F.sum("number_of_persons_killed").alias("killed"),
        count_if(is_severe(severity("any_casualty"))).alias("severe_crashes"),
    )
    return yearly.withColumn("severe_share", F.col("severe_crashes").cast("double") / F.col("crashes"))


def monthly_casualty_trend(crashes: DataFrame) -> DataFrame:
    """Crashes, injured, killed and severe crashes per (year, month)."""
    rows = cast_columns(
        _dated(crashes).where(F.col("_date").isNotNull()), COUNT_COLUMNS, "int"
    ).select(
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        "number_of_persons_injured",
        "number_of_persons_killed",
        severity("any_casualty").alias("severity"),
    )
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("crashes"),
        sum_or_zero("number_of_persons_injured").alias("injured"),
        sum_or_zero("number_of_persons_killed").alias("killed"),
        count_if(is_severe("severity")).alias("severe_crashes"),
    )


_D = sql_us_date("crash_date")
_KEYED = f"SELECT {_D} AS d, crash_time, * EXCLUDE (crash_date, crash_time) FROM crash_reports WHERE collision_id IS NOT NULL"

HOURLY_COUNTS_SQL = f"""
SELECT CAST(hour({sql_timestamp('d', 'crash_time')}) AS INTEGER) AS hour, count(*) AS crashes
FROM ({_KEYED}) GROUP BY 1 ORDER BY crashes DESC, hour NULLS FIRST
"""

MONTHLY_COUNTS_SQL = f"""
SELECT CAST(month(d) AS INTEGER) AS month, count(*) AS crashes
FROM ({_KEYED}) GROUP BY 1 ORDER BY month NULLS FIRST
"""

YEARLY_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS crashes
FROM ({_KEYED}) GROUP BY 1 ORDER BY year NULLS FIRST
"""

WEEKDAY_COUNTS_SQL = f"""
SELECT {sql_dow('d')} AS day_of_week, count(*) AS crashes
FROM ({_KEYED}) GROUP BY 1 ORDER BY day_of_week NULLS FIRST
"""

WEEKEND_WEEKDAY_COUNTS_SQL = f"""
SELECT CASE WHEN {sql_dow('d')} IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*) AS crashes, count(DISTINCT d) AS days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT d) AS per_day
FROM ({_KEYED}) WHERE d IS NOT NULL GROUP BY 1
"""

HOUR_WEEKDAY_MATRIX_SQL = f"""
WITH c AS (
  SELECT {sql_dow('d')} AS day_of_week,
         CAST(hour({sql_timestamp('d', 'crash_time')}) AS INTEGER) AS hour, count(*) AS n
  FROM ({_KEYED}) GROUP BY 1, 2
), g AS (
  SELECT CAST(a.day_of_week AS INTEGER) AS day_of_week, CAST(b.hour AS INTEGER) AS hour
  FROM range(1, 8) a(day_of_week), range(0, 24) b(hour)
)
SELECT g.day_of_week, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS crashes
FROM g LEFT JOIN c ON g.day_of_week = c.day_of_week AND g.hour = c.hour
ORDER BY 1, 2
"""

_BOROUGH_ROWS = f"""
SELECT d AS day, borough, {sql_int('number_of_persons_injured')} AS inj,
       {sql_int('number_of_persons_killed')} AS kil
FROM ({_KEYED}) WHERE d IS NOT NULL
  AND borough IN ('BROOKLYN', 'QUEENS', 'MANHATTAN', 'BRONX', 'STATEN ISLAND')
"""

DAILY_BOROUGH_COUNTS_SQL = f"""
SELECT day AS crash_date, borough, count(*) AS crashes,
       CAST(coalesce(sum(inj), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum(kil), 0) AS BIGINT) AS killed
FROM ({_BOROUGH_ROWS}) GROUP BY 1, 2
"""

ROLLING_7DAY_BOROUGH_COUNTS_SQL = f"""
WITH r AS ({_BOROUGH_ROWS}),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r
),
b AS (SELECT unnest(['BROOKLYN', 'QUEENS', 'MANHATTAN', 'BRONX', 'STATEN ISLAND']) AS borough),
daily AS (SELECT borough, day, count(*) AS n FROM r GROUP BY 1, 2)
SELECT b.borough, cal.day,
       CAST(coalesce((SELECT n FROM daily WHERE daily.borough = b.borough AND daily.day = cal.day), 0) AS BIGINT) AS crashes_day,
       CAST(coalesce((SELECT sum(n) FROM daily WHERE daily.borough = b.borough
                      AND daily.day BETWEEN cal.day - 6 AND cal.day), 0) AS BIGINT) AS crashes_7d
FROM b, cal
"""

YEARLY_BOROUGH_CHANGE_SQL = f"""
WITH y AS (SELECT borough, CAST(year(day) AS INTEGER) AS year, count(*) AS crashes
           FROM ({_BOROUGH_ROWS}) GROUP BY 1, 2)
SELECT y.borough, y.year, y.crashes, p.crashes AS prev_crashes,
       100.0 * (y.crashes - p.crashes) / p.crashes AS change_pct
FROM y LEFT JOIN y p ON p.borough = y.borough AND p.year = y.year - 1
"""

MONTHLY_CASUALTY_TREND_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS crashes,
       CAST(coalesce(sum({sql_int('number_of_persons_injured')}), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum({sql_int('number_of_persons_killed')}), 0) AS BIGINT) AS killed,
       count(*) FILTER (WHERE {sql_severity('any_casualty')} IN ('Fatality', 'Serious Injury')) AS severe_crashes
FROM ({_KEYED}) WHERE d IS NOT NULL GROUP BY 1, 2
"""

CASUALTY_SUMS_BY_YEAR_SQL = f"""
SELECT *, CAST(severe_crashes AS DOUBLE) / crashes AS severe_share FROM (
  SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS crashes,
         CAST(sum({sql_int('number_of_persons_injured')}) AS BIGINT) AS injured,
         CAST(sum({sql_int('number_of_persons_killed')}) AS BIGINT) AS killed,
         count(*) FILTER (WHERE {sql_severity('any_casualty')} IN ('Fatality', 'Serious Injury')) AS severe_crashes
  FROM ({_KEYED}) GROUP BY 1
)
"""
