"""Text-to-type rules: integers, coordinates, dates, wall-clock times.

Raw crash data arrives as text. Every rule here is total: text that does not
parse becomes NULL instead of failing the job, whatever the session's ANSI
setting. All of them are built-in expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.common import ColumnOrName, as_column

# A wall-clock time: one or two hour digits, a colon, two minute digits.
TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}\z"

# A decimal number; casting alone would also take 'NaN', 'Infinity' and '1d'.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_int(c: ColumnOrName) -> Column:
    """Whole number as ``int``; NULL for text such as ``'1.5'`` or ``'n/a'``."""
    return as_column(c).try_cast("int")


def to_long(c: ColumnOrName) -> Column:
    """Whole number as ``bigint``; NULL if the text is not an integer."""
    return as_column(c).try_cast("bigint")


def to_double(c: ColumnOrName) -> Column:
    """Decimal number as ``double``; NULL if the text is not a number."""
    col = as_column(c)
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def is_bad_int(c: ColumnOrName) -> Column:
    """True when the text is present but is not an integer."""
    col = as_column(c)
    return col.isNotNull() & col.try_cast("bigint").isNull()


def is_bad_double(c: ColumnOrName) -> Column:
    """True when the text is present but is not a number."""
    col = as_column(c)
    return col.isNotNull() & to_double(col).isNull()


# Dates as the export and the feed write them.
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _date_of(year: Column, month: Column, day: Column) -> Column:
    """A date from its parts, NULL when they name no calendar day.

    Built from parts rather than parsed with a pattern, so the answer does not
    depend on the session's date parser policy (a lenient legacy parser would
    accept '5/4/2019' or read '05/04/20190' as the year 20190).
    """
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year >= 1, stamp.cast("date"))


def us_date(c: ColumnOrName) -> Column:
    """Export date, ``MM/dd/yyyy``, as a ``date``; NULL if invalid."""
    col = as_column(c)
    parts = _date_of(
        F.substring(col, 7, 4).cast("int"), F.substring(col, 1, 2).cast("int"), F.substring(col, 4, 2).cast("int")
    )
    return F.when(col.rlike(US_DATE_PATTERN), parts)


def iso_date(c: ColumnOrName) -> Column:
    """Feed date, ``yyyy-MM-ddT...``: the part before ``T`` as a ``date``."""
    day = F.substring_index(as_column(c), "T", 1)
    parts = _date_of(
        F.substring(day, 1, 4).cast("int"), F.substring(day, 6, 2).cast("int"), F.substring(day, 9, 2).cast("int")
    )
    return F.when(day.rlike(ISO_DATE_PATTERN), parts)


def time_hour(c: ColumnOrName) -> Column:
    """Hour of an ``H:mm`` / ``HH:mm`` time, or NULL if the time is invalid."""
    col = as_column(c)
    hour = F.substring_index(col, ":", 1).try_cast("int")
    minute = F.substring_index(col, ":", -1).try_cast("int")
    valid = col.rlike(TIME_PATTERN) & (hour <= 23) & (minute <= 59)
    return F.when(valid, hour)


def time_minute(c: ColumnOrName) -> Column:
    """Minute of a valid ``H:mm`` time, or NULL."""
    col = as_column(c)
    return F.when(
        time_hour(col).isNotNull(), F.substring_index(col, ":", -1).try_cast("int")
    )


def is_valid_time(c: ColumnOrName) -> Column:
    """True for ``H:mm`` / ``HH:mm`` with hour 0-23 and minute 0-59."""
    return F.coalesce(time_hour(c).isNotNull(), F.lit(False))


def minute_of_day(c: ColumnOrName) -> Column:
    """Minutes since midnight of a valid time, or NULL."""
    return time_hour(c) * 60 + time_minute(c)


def wall_clock(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Date plus ``H:mm`` time as a zone-free timestamp.

    NULL if either part is NULL or invalid. Building the value from its parts,
    instead of formatting and parsing a string, makes it independent of the
    session time zone and of the parser policy.
    """
    d = as_column(date)
    hour = time_hour(time)
    minute = time_minute(time)
    return F.when(
        d.isNotNull() & hour.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0)
        ),
    )
