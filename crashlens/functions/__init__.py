"""Column rules: each returns a ``Column`` built only from Spark built-ins."""

from crashlens.functions.calendar import calendar_columns, is_weekend, time_of_day
from crashlens.functions.parsing import (
    is_bad_double,
    is_bad_int,
    is_valid_time,
    iso_date,
    minute_of_day,
    time_hour,
    to_double,
    to_int,
    to_long,
    us_date,
    wall_clock,
)
from crashlens.functions.severity import (
    has_factor,
    involves_vulnerable,
    is_severe,
    severity,
    severity_category,
    speeding_flag,
    total_fatalities,
    total_injuries,
    vehicle_only,
)
from crashlens.functions.text import fill_label, is_blank, normalise_name

__all__ = [
    "calendar_columns",
    "fill_label",
    "has_factor",
    "involves_vulnerable",
    "is_bad_double",
    "is_bad_int",
    "is_blank",
    "is_severe",
    "is_valid_time",
    "is_weekend",
    "iso_date",
    "minute_of_day",
    "normalise_name",
    "severity",
    "severity_category",
    "speeding_flag",
    "time_hour",
    "time_of_day",
    "to_double",
    "to_int",
    "to_long",
    "total_fatalities",
    "total_injuries",
    "us_date",
    "vehicle_only",
    "wall_clock",
]
