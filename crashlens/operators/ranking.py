"""Counting, ordering and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str | Column], name: str = "crashes") -> DataFrame:
    """Rows per key; NULL is a group of its own.

    Planned as a partial count per task and a final count after the shuffle, so
    a hot key (one street holding a tenth of all rows) costs one row per task in
    the shuffle, not its whole share of the data.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _order(measures: list[str], keys: list[str]) -> list[Column]:
    """Measures descending, then keys ascending with NULL first, for stable ties."""
    return [F.col(m).desc() for m in measures] + [F.col(k).asc_nulls_first() for k in keys]


def ranked(df: DataFrame, measures: list[str], keys: list[str]) -> DataFrame:
    """Order by measures descending and keys ascending (NULL first)."""
    return df.orderBy(*_order(measures, keys))


def top_k(df: DataFrame, measures: list[str], keys: list[str], k: int) -> DataFrame:
    """First ``k`` rows by measures descending, ties broken by keys ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and
    only those are merged, so the sort never sees the whole input.
    """
    return ranked(df, measures, keys).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    measures: list[str],
    keys: list[str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """First ``k`` rows of each group, ranked 1..k without gaps or shared ranks.

    Meant for already aggregated input (one row per group and key). Spark plans
    the rank filter as a ``WindowGroupLimit`` that trims each group to ``k``
    rows before the shuffle.
    """
    window = Window.partitionBy(*group).orderBy(*_order(measures, keys))
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= k
    )
