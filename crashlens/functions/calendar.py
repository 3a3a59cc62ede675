"""Calendar columns: year, month, day of week, weekend flag, time-of-day band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import ColumnOrName, as_column

SUNDAY, SATURDAY = 1, 7

# Time-of-day bands by hour, upper bound inclusive; any other hour, NULL
# included, is 'Night'.
TIME_OF_DAY_BANDS = [
    (5, "Late Night"),
    (11, "Morning"),
    (16, "Afternoon"),
    (20, "Evening"),
]
NIGHT = "Night"


def day_of_week(c: ColumnOrName) -> Column:
    """Day of week of a date or timestamp: 1 Sunday .. 7 Saturday."""
    return F.dayofweek(as_column(c))


def is_weekend(dow: ColumnOrName) -> Column:
    """True for days 1 and 7; false otherwise, NULL included."""
    return F.coalesce(as_column(dow).isin(SUNDAY, SATURDAY), F.lit(False))


def time_of_day(hour: ColumnOrName) -> Column:
    """Band of an hour: 0-5 Late Night, 6-11 Morning, 12-16 Afternoon,
    17-20 Evening, anything else (NULL too) Night."""
    h = as_column(hour)
    out = None
    low = 0
    for high, label in TIME_OF_DAY_BANDS:
        cond = (h >= low) & (h <= high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
        low = high + 1
    return out.otherwise(NIGHT)


def calendar_columns(ts: ColumnOrName) -> dict[str, Column]:
    """Year, month, day of week, weekend flag and band of a timestamp."""
    t = as_column(ts)
    dow = F.dayofweek(t)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_week": dow,
        "is_weekend": is_weekend(dow),
        "time_of_day": time_of_day(F.hour(t)),
    }


def with_calendar(df: DataFrame, source: str) -> DataFrame:
    """``df`` with year, month, day of week (1 Sunday) and hour of ``source``,
    a date or timestamp column."""
    return df.withColumns(
        {
            "year": F.year(source),
            "month": F.month(source),
            "day_of_week": F.dayofweek(source),
            "hour": F.hour(source),
        }
    )
