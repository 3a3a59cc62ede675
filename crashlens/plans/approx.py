"""Cheap estimates at any scale: distinct crashes, busiest streets, time quantiles.

Each runs in one pass with bounded memory per task and a small, fixed-size
shuffle: HyperLogLog++ sketches per month, Greenwald-Khanna summaries for
quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parsing import minute_of_day, us_date
from crashlens.operators.cleaning import drop_null_keys
from crashlens.operators.ranking import count_by, top_k

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def distinct_crashes_per_month(crashes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct collision ids per (year, month) of the export date.

    A HyperLogLog++ sketch per month with relative standard deviation ``rsd``
    (1% by default, so a 5% error is five deviations away). Copies of a row
    hash to the same value and never change the estimate.
    """
    dated = drop_null_keys(crashes).withColumn("_date", us_date("crash_date")).where(
        F.col("_date").isNotNull()
    )
    return dated.groupBy(
        F.year("_date").alias("year"), F.month("_date").alias("month")
    ).agg(F.approx_count_distinct("collision_id", rsd).alias("distinct_ids"))


def top_streets(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest on-streets with their counts.

    Counting with a partial aggregation is already a single pass whose
    shuffle holds one row per distinct street per task, the same bound a
    heavy-hitter sketch would need to hold every candidate; its counts are
    exact, so the error bound is met with no error at all, and a street with
    a third of all rows costs one row per task.
    """
    streets = crashes.where(F.col("on_street_name").isNotNull()).select("on_street_name")
    return top_k(count_by(streets, ["on_street_name"]), ["crashes"], ["on_street_name"], k)


def crash_minute_quantiles(
    crashes: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the minute of day of crashes with an id and a
    valid time; each value returned occurs in the data.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task, with rank
    error at most 1/``accuracy`` of the rows.
    """
    minutes = drop_null_keys(crashes).select(minute_of_day("crash_time").alias("v")).where(
        F.col("v").isNotNull()
    )
    summary = minutes.agg(F.percentile_approx("v", quantiles, accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in quantiles])
    return summary.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("minute_of_day")))).select(
        F.col("p").cast("double").alias("p"), F.col("minute_of_day").cast("int").alias("minute_of_day")
    )
