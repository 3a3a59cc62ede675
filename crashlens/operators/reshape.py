"""Reshaping repeating column groups into long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt_slots(
    df: DataFrame,
    slots: list[str],
    keep: list[str],
    name: str,
    slot_column: str | None = None,
    drop_nulls: bool = True,
) -> DataFrame:
    """One row per slot value: ``keep`` columns, optional slot number, ``name``.

    Plans as a single scan feeding an ``Expand``, instead of one scan per slot
    as a union of five projections would. With ``drop_nulls`` empty slots give
    no row.
    """
    slot_ids = [F.lit(i + 1) for i in range(len(slots))]
    pairs = F.array(
        *[F.struct(sid.alias("slot"), F.col(s).alias("value")) for sid, s in zip(slot_ids, slots)]
    )
    long = df.select(*keep, F.inline(pairs))
    if drop_nulls:
        long = long.where(F.col("value").isNotNull())
    cols = [*keep]
    if slot_column:
        cols.append(F.col("slot").cast("int").alias(slot_column))
    cols.append(F.col("value").alias(name))
    return long.select(*cols)


def distinct_slot_values(slots: list[str], exclude: list[str] = ()) -> Column:
    """Array of the distinct non-NULL values of a row's slots, minus ``exclude``.

    Exploding it gives one row per value a crash cites, however many slots
    repeat it, without a shuffle to remove the repeats.
    """
    values = F.filter(
        F.array(*[F.col(s) for s in slots]),
        lambda v: v.isNotNull() & ~v.isin(*exclude) if exclude else v.isNotNull(),
    )
    return F.array_distinct(values)
