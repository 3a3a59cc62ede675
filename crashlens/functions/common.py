"""Small helpers shared by the column rules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(c: ColumnOrName) -> Column:
    """A column for a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def any_of(conditions: list[Column]) -> Column:
    """OR of predicates. NULL operands stay NULL, so a NULL is never true."""
    out = conditions[0]
    for cond in conditions[1:]:
        out = out | cond
    return out


def all_of(conditions: list[Column]) -> Column:
    """AND of predicates. A NULL operand makes the result NULL or false."""
    out = conditions[0]
    for cond in conditions[1:]:
        out = out & cond
    return out


def plus(columns: list[ColumnOrName]) -> Column:
    """Sum of columns: NULL if an operand is NULL or the sum does not fit its type."""
    cols = [as_column(c) for c in columns]
    out = cols[0]
    for c in cols[1:]:
        out = F.try_add(out, c)
    return out


def count_if(cond: Column) -> Column:
    """Aggregate: rows where the condition is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Aggregate: sum skipping NULLs, 0 when nothing was summed."""
    return F.coalesce(F.sum(as_column(c)), F.lit(0)).cast("bigint")
