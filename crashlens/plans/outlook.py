"""What counts will be: recent days once all records are in, and the coming month.

Both work on counts per day, so after one aggregation their size depends on the
calendar and no longer on the number of crashes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parsing import iso_date, to_long
from crashlens.plans.feed import VERSION_ORDER
from crashlens.plans.sqltext import sql_bigint, sql_iso_date
from crashlens.plans.temporal import borough_days
from crashlens.schema import BOROUGHS
from crashlens.workspace import cut_lineage

#: The month to forecast; everything before its first day is learned from.
MONTH = (date(2024, 7, 1), date(2024, 7, 31))
#: By how much a week counts less than the one after it; the best of these is learned.
FADING = [0.8, 0.9, 0.95, 0.98, 1.0]
#: Weeks that a forecast looks back on, and past months on which the fading is tried.
WEEKS = 104
TRIALS = 12


def recent_crash_estimate(feed: DataFrame) -> DataFrame:
    """Per crash date, the crashes known so far and how many there will be in the end.

    How late records arrive is learned from all crashes: of those that could have
    been known after ``d`` days, some came just then. A recent day has all of its
    later arrivals still ahead, and its count is raised by their usual share. Only
    the first delivery of a crash counts.
    """
    last = F.to_date(F.max("fetched_at")).alias("last")
    first = F.to_date(F.min("fetched_at")).alias("first")
    span = feed.agg(first, last).first()
    rows = feed.select(to_long("collision_id").alias("id"), iso_date("crash_date").alias("day"), *VERSION_ORDER)
    rows = rows.withColumn("delay", F.datediff(F.to_date("fetched_at"), "day")).where("id IS NOT NULL AND delay >= 0")
    crashes = rows.groupBy("id").agg(F.min_by(F.struct("day", "delay"), F.struct(*VERSION_ORDER)).alias("found")).select("found.*")
    counts = crashes.where(F.col("day") >= F.lit(span["first"])).groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts)

    # A count takes part in every delay from its own to the longest its day can have had.
    longest = F.datediff(F.lit(span["last"]), "day")
    could = counts.select(F.explode(F.sequence("delay", longest)).alias("delay"), "n").groupBy("delay").agg(F.sum("n").alias("could"))
    came = counts.groupBy("delay").agg(F.sum("n").alias("came")).join(could, "delay")
    ahead = came.where("delay > 0").select(
        F.explode(F.sequence(F.lit(0), F.col("delay") - 1)).alias("age"), (1 - F.col("came") / F.col("could")).alias("before")
    )
    shares = ahead.groupBy("age").agg(F.product("before").alias("share"))
    days = counts.groupBy("day").agg(F.sum("n").alias("known")).withColumn("age", longest)
    share = F.coalesce("share", F.lit(1.0))
    return days.join(shares, "age", "left").select(
        F.col("day").alias("crash_date"), "known", share.alias("reported_share"), F.try_divide(F.col("known").cast("double"), share).alias("expected")
    )


def _weekly(counts: DataFrame, starts: list[date], weeks: int) -> DataFrame:
    """For each start, borough and weekday: the counts of the ``weeks`` weeks before
    it, with their age in weeks; 0 on days without crashes."""
    spark = counts.sparkSession
    origins = spark.createDataFrame([(start,) for start in starts], "start date")
    days = origins.select(
        "start", F.explode(F.sequence(F.lit(1), F.lit(7 * weeks))).alias("back"), F.array(*map(F.lit, BOROUGHS)).alias("boroughs")
    ).select("start", F.floor((F.col("back") - 1) / 7).alias("age"), F.date_sub("start", F.col("back")).alias("day"), F.explode("boroughs").alias("borough"))
    filled = days.join(counts, ["borough", "day"], "left").fillna(0, ["n"])
    return filled.withColumn("weekday", F.dayofweek("day"))


def _faded(weekly: DataFrame, first: date) -> DataFrame:
    """The mean count per start, borough, weekday and fading, newer weeks counting more."""
    rated = weekly.where(F.col("day") >= F.lit(first)).withColumn("fading", F.explode(F.array(*map(F.lit, FADING))))
    weight = F.pow("fading", "age")
    return rated.groupBy("start", "borough", "weekday", "fading").agg((F.sum(F.col("n") * weight) / F.sum(weight)).alias("forecast"))


def borough_crash_forecast(crashes: DataFrame, month: tuple[date, date] = MONTH) -> DataFrame:
    """Per borough and day of a month, the crashes to expect and those there were.

    The forecast is the borough's mean on the same weekday, in which newer weeks
    count more. How much more is learned: each choice forecasts the four weeks
    after every one of the last twelve four-week steps, and the one that comes
    closest is taken. Only crashes before the month are used. Without any the
    forecast is 0.
    """
    spark = crashes.sparkSession
    first, last = month
    counts = borough_days(crashes).where(F.col("day") <= F.lit(last)).groupBy("borough", "day").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts)
    known = counts.where(F.col("day") < F.lit(first))
    earliest = known.agg(F.min("day")).first()[0] or first
    starts = [date.fromordinal(first.toordinal() - 28 * k) for k in range(1, TRIALS + 1)]
    starts = [start for start in starts if (start - earliest).days >= 28]

    best = FADING[-1]
    if starts:
        past = _faded(_weekly(known, starts, WEEKS), earliest)
        after = _weekly(known, [date.fromordinal(start.toordinal() + 28) for start in starts], 4)
        after = after.withColumn("start", F.date_sub("start", 28)).select("start", "borough", "weekday", "n")
        missed = past.join(after, ["start", "borough", "weekday"]).groupBy("fading").agg(F.sum(F.abs(F.col("forecast") - F.col("n"))).alias("missed"))
        best = missed.orderBy("missed", "fading").first()["fading"]

    usual = _faded(_weekly(known, [first], WEEKS), earliest).where(F.col("fading") == best)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.array(*map(F.lit, BOROUGHS)).alias("boroughs"))
    days = days.select(F.explode("boroughs").alias("borough"), "day", F.dayofweek("day").alias("weekday"))
    return (
        days.join(usual, ["borough", "weekday"], "left")
        .join(counts, ["borough", "day"], "left")
        .select("borough", "day", F.coalesce("n", F.lit(0)).cast("long").alias("crashes"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
    )


_DAY, _FETCHED = sql_iso_date("crash_date"), "CAST(fetched_at AS DATE)"

RECENT_CRASH_ESTIMATE_SQL = f"""
WITH span AS (SELECT min({_FETCHED}) AS f, max({_FETCHED}) AS t FROM feed_pages),
c AS (
  SELECT arg_min(day, (fetched_at, file_name, row_no)) AS day, arg_min(fetched - day, (fetched_at, file_name, row_no)) AS d
  FROM (SELECT *, {sql_bigint('collision_id')} AS id, {_DAY} AS day, {_FETCHED} AS fetched FROM feed_pages)
  WHERE id IS NOT NULL AND day <= fetched GROUP BY id
), k AS (SELECT c.*, t FROM c, span WHERE day >= f),
h AS (SELECT d, (SELECT count(*) FROM k b WHERE b.t - b.day >= a.d AND b.d <= a.d) AS n, count(*) AS m FROM k a GROUP BY d)
SELECT day AS crash_date, count(*) AS known,
       coalesce((SELECT product(1 - h.m / h.n) FROM h WHERE h.d > t - day), 1) AS reported_share,
       count(*) / nullif(coalesce((SELECT product(1 - h.m / h.n) FROM h WHERE h.d > t - day), 1), 0) AS expected
FROM k GROUP BY day, t
"""
