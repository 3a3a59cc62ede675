"""Column names, column groups and declared schemas of the crash data.

Three shapes meet in this library:

* the raw bulk export (``crash_reports``): 29 text columns;
* the raw JSON feed (``feed_pages``): the same 29 record fields, with ``location``
  as a nested object, plus the landing columns a fetcher adds to every record;
* the curated table (``warehouse_collisions``): 38 typed columns in a fixed order.

Everything is declared, never inferred: inference costs an extra pass over the
input and guesses differently from page to page.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight casualty counts, in export order.
COUNT_COLUMNS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]
INJURED_COLUMNS = [c for c in COUNT_COLUMNS if c.endswith("_injured")]
KILLED_COLUMNS = [c for c in COUNT_COLUMNS if c.endswith("_killed")]
# Counts that mark a crash as hurting a pedestrian or cyclist.
VULNERABLE_COLUMNS = [
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
]

# The five contributing-factor slots and the five vehicle slots. Slots 1 and 2 of
# the vehicle group have no underscore before the digit; that is how the export
# and the feed name them.
FACTOR_COLUMNS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
VEHICLE_COLUMNS = [
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]

# The 29 record fields, in export order.
RAW_COLUMNS = [
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    *COUNT_COLUMNS,
    *FACTOR_COLUMNS,
    "collision_id",
    *VEHICLE_COLUMNS,
]

# Landing columns stamped on every feed record by the fetcher.
LANDING_COLUMNS = ["file_name", "page_no", "row_no", "fetched_at"]

# The 29 feed record fields, in feed order (the id first).
FEED_RECORD_COLUMNS = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    *COUNT_COLUMNS,
    *FACTOR_COLUMNS,
    *VEHICLE_COLUMNS,
]

# The five borough labels as the export writes them.
BOROUGHS = ["BROOKLYN", "QUEENS", "MANHATTAN", "BRONX", "STATEN ISLAND"]

# Severity labels of the analysis reports.
FATALITY = "Fatality"
SERIOUS_INJURY = "Serious Injury"
MINOR_DAMAGE = "Minor Damage"
SEVERE_LABELS = [FATALITY, SERIOUS_INJURY]

# Placeholder labels that mean "not recorded".
UNSPECIFIED_FACTOR = "Unspecified"
UNKNOWN_VEHICLE = "UNKNOWN"
PLACEHOLDER_BOROUGH = "0"
UNSAFE_SPEED = "Unsafe Speed"

_S = T.StringType()

RAW_SCHEMA = T.StructType([T.StructField(c, _S) for c in RAW_COLUMNS])

LOCATION_TYPE = T.StructType(
    [T.StructField("latitude", _S), T.StructField("longitude", _S)]
)

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(c, LOCATION_TYPE if c == "location" else _S)
        for c in FEED_RECORD_COLUMNS
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("page_no", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

FEED_SCHEMA = T.StructType(LANDING_SCHEMA.fields + FEED_RECORD_SCHEMA.fields)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("collision_id", T.LongType()),
        T.StructField("crash_timestamp", T.TimestampNTZType()),
        T.StructField("crash_date", T.DateType()),
        T.StructField("crash_time", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("time_of_day", _S),
        T.StructField("borough", _S),
        T.StructField("zip_code", _S),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", _S),
        T.StructField("on_street_name", _S),
        T.StructField("cross_street_name", _S),
        T.StructField("off_street_name", _S),
        T.StructField("total_injuries", T.IntegerType()),
        T.StructField("total_fatalities", T.IntegerType()),
        T.StructField("severity_category", _S),
        *[T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS],
        *[T.StructField(c, _S) for c in FACTOR_COLUMNS],
        *[T.StructField(c, _S) for c in VEHICLE_COLUMNS],
    ]
)
CURATED_COLUMNS = CURATED_SCHEMA.fieldNames()

# Columns the curation derives from others; the rest are copied or cast.
DERIVED_COLUMNS = [
    "year",
    "month",
    "day_of_week",
    "is_weekend",
    "time_of_day",
    "total_injuries",
    "total_fatalities",
    "severity_category",
]
