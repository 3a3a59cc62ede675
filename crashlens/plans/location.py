"""Where crashes happen: points, boroughs, streets, grid cells and zip codes.

Every report reads the raw export, copies and rows without an id included,
casts only the columns it needs and aggregates with a partial step before the
shuffle. Placeholder points and hot streets therefore never load one task with
their share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import sum_or_zero
from crashlens.functions.parsing import to_double, to_int
from crashlens.functions.text import normalise_name
from crashlens.operators.cleaning import drop_placeholders, require
from crashlens.operators.ranking import count_by, ranked, top_k
from crashlens.plans.sqltext import sql_double, sql_int, sql_norm_name
from crashlens.schema import PLACEHOLDER_BOROUGH


def located(crashes: DataFrame, drop_origin: bool = False) -> DataFrame:
    """Rows with both coordinates as doubles; optionally without exactly (0, 0).

    A point with only one zero coordinate stays.
    """
    points = crashes.withColumns(
        {"latitude": to_double("latitude"), "longitude": to_double("longitude")}
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if drop_origin:
        points = points.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return points


def hotspots(crashes: DataFrame, k: int = 10, drop_origin: bool = True) -> DataFrame:
    """The ``k`` exact coordinates with most crashes; ties by latitude, longitude."""
    counts = count_by(located(crashes, drop_origin), ["latitude", "longitude"])
    return top_k(counts, ["crashes"], ["latitude", "longitude"], k)


def hotspots_raw(crashes: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`hotspots`, with the (0, 0) placeholder counted as a point."""
    return hotspots(crashes, k, drop_origin=False)


def by_borough(crashes: DataFrame, clean: bool = True) -> DataFrame:
    """Crashes per borough label, most first.

    ``clean`` leaves out NULL and the placeholder ``'0'``; labels are compared
    exactly as written.
    """
    rows = crashes.select("borough")
    if clean:
        rows = drop_placeholders(rows, "borough", [PLACEHOLDER_BOROUGH])
    return ranked(count_by(rows, ["borough"]), ["crashes"], ["borough"])


def top_intersections(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (on-street, cross-street) pairs with most crashes, as written."""
    pairs = require(crashes, "on_street_name", "cross_street_name")
    counts = count_by(pairs, ["on_street_name", "cross_street_name"])
    return top_k(counts, ["crashes"], ["on_street_name", "cross_street_name"], k)


def top_streets(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` on-streets with most crashes, labels as written."""
    streets = require(crashes, "on_street_name")
    return top_k(count_by(streets, ["on_street_name"]), ["crashes"], ["on_street_name"], k)


def fatal_located(crashes: DataFrame) -> DataFrame:
    """Crashes with people killed and both coordinates; (0, 0) stays."""
    return located(crashes).withColumn("killed", to_int("number_of_persons_killed")).where(
        F.col("killed") > 0
    )


def fatalities_by_borough(crashes: DataFrame) -> DataFrame:
    """People killed per borough in fatal crashes that have both coordinates.

    The (0, 0) placeholder and borough ``'0'`` stay; NULL and ``'Unknown'``
    boroughs are left out.
    """
    fatal = drop_placeholders(fatal_located(crashes), "borough", ["Unknown"])
    sums = fatal.groupBy("borough").agg(F.sum("killed").cast("bigint").alias("fatalities"))
    return ranked(sums, ["fatalities"], ["borough"])


def grid_hotspots(crashes: DataFrame, k: int = 25, cells_per_degree: int = 100) -> DataFrame:
    """The ``k`` busiest map cells of 1/``cells_per_degree`` degree (about 1 km).

    Cells come from flooring scaled coordinates; points at exactly (0, 0) are
    left out. Each cell carries its injured and killed people.
    """
    cells = located(crashes, drop_origin=True).select(
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_lon"),
        to_int("number_of_persons_injured").alias("injured"),
        to_int("number_of_persons_killed").alias("killed"),
    )
    sums = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("crashes"),
        sum_or_zero("injured").alias("injured"),
        sum_or_zero("killed").alias("killed"),
    )
    return top_k(sums, ["crashes"], ["cell_lat", "cell_lon"], k)


def zip_code_counts(crashes: DataFrame) -> DataFrame:
    """Crashes and injured people per zip code, outer white space removed."""
    rows = crashes.where(F.col("zip_code").isNotNull()).select(
        F.regexp_replace(F.col("zip_code"), r"^\s+|\s+$", "").alias("zip_code"),
        to_int("number_of_persons_injured").alias("injured"),
    )
    return rows.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("crashes"), sum_or_zero("injured").alias("injured")
    )


def street_fatalities(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` streets where most people were killed, names normalised.

    Case and white space variants of a name count together. Ordered by killed,
    then crashes, descending; then street.
    """
    rows = crashes.where(
        F.col("collision_id").isNotNull() & F.col("on_street_name").isNotNull()
    ).select(
        normalise_name("on_street_name").alias("street"),
        to_int("number_of_persons_injured").alias("injured"),
        to_int("number_of_persons_killed").alias("killed"),
    )
    # The empty-name group is dropped after aggregating, so the name is
    # normalised once per row rather than once in a filter and again after it.
    sums = (
        rows.groupBy("street")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            sum_or_zero("injured").alias("injured"),
            sum_or_zero("killed").alias("killed"),
        )
        .where(F.col("street").isNotNull())
    )
    return top_k(sums, ["killed", "crashes"], ["street"], k)


def casualty_sums_by_borough(crashes: DataFrame) -> DataFrame:
    """Crashes, injured and killed per borough label; NULL is a group.

    Sums skip NULL counts and are NULL when a group has none.
    """
    rows = crashes.select(
        "borough",
        to_int("number_of_persons_injured").alias("injured"),
        to_int("number_of_persons_killed").alias("killed"),
    )
    return rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("injured").cast("bigint").alias("injured"),
        F.sum("killed").cast("bigint").alias("killed"),
    )


_LAT, _LON = sql_double("latitude"), sql_double("longitude")

HOTSPOTS_RAW_SQL = f"""
SELECT {_LAT} AS latitude, {_LON} AS longitude, count(*) AS crashes
FROM crash_reports
WHERE {_LAT} IS NOT NULL AND {_LON} IS NOT NULL
GROUP BY 1, 2
ORDER BY crashes DESC, latitude, longitude
LIMIT 10
"""

HOTSPOTS_SQL = f"""
SELECT {_LAT} AS latitude, {_LON} AS longitude, count(*) AS crashes
FROM crash_reports
WHERE {_LAT} IS NOT NULL AND {_LON} IS NOT NULL AND NOT ({_LAT} = 0 AND {_LON} = 0)
GROUP BY 1, 2
ORDER BY crashes DESC, latitude, longitude
LIMIT 10
"""

BOROUGH_COUNTS_RAW_SQL = """
SELECT borough, count(*) AS crashes FROM crash_reports
GROUP BY borough ORDER BY crashes DESC, borough NULLS FIRST
"""

BOROUGH_COUNTS_SQL = """
SELECT borough, count(*) AS crashes FROM crash_reports
WHERE borough IS NOT NULL AND borough <> '0'
GROUP BY borough ORDER BY crashes DESC, borough
"""

TOP_INTERSECTIONS_SQL = """
SELECT on_street_name, cross_street_name, count(*) AS crashes FROM crash_reports
WHERE on_street_name IS NOT NULL AND cross_street_name IS NOT NULL
GROUP BY 1, 2 ORDER BY crashes DESC, on_street_name, cross_street_name LIMIT 10
"""

TOP_STREETS_SQL = """
SELECT on_street_name, count(*) AS crashes FROM crash_reports
WHERE on_street_name IS NOT NULL
GROUP BY 1 ORDER BY crashes DESC, on_street_name LIMIT 10
"""

BOROUGH_FATALITIES_SQL = f"""
SELECT borough, CAST(sum({sql_int('number_of_persons_killed')}) AS BIGINT) AS fatalities
FROM crash_reports
WHERE {sql_int('number_of_persons_killed')} > 0 AND {_LAT} IS NOT NULL AND {_LON} IS NOT NULL
  AND borough IS NOT NULL AND borough <> 'Unknown'
GROUP BY borough ORDER BY fatalities DESC, borough
"""

GRID_HOTSPOTS_SQL = f"""
SELECT CAST(floor({_LAT} * 100) AS BIGINT) AS cell_lat,
       CAST(floor({_LON} * 100) AS BIGINT) AS cell_lon,
       count(*) AS crashes,
       CAST(coalesce(sum({sql_int('number_of_persons_injured')}), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum({sql_int('number_of_persons_killed')}), 0) AS BIGINT) AS killed
FROM crash_reports
WHERE {_LAT} IS NOT NULL AND {_LON} IS NOT NULL AND NOT ({_LAT} = 0 AND {_LON} = 0)
GROUP BY 1, 2 ORDER BY crashes DESC, cell_lat, cell_lon LIMIT 25
"""

ZIP_CODE_COUNTS_SQL = f"""
SELECT regexp_replace(zip_code, '^\\s+|\\s+$', '', 'g') AS zip_code, count(*) AS crashes,
       CAST(coalesce(sum({sql_int('number_of_persons_injured')}), 0) AS BIGINT) AS injured
FROM crash_reports WHERE zip_code IS NOT NULL GROUP BY 1
"""

STREET_FATALITIES_SQL = f"""
SELECT street, count(*) AS crashes,
       CAST(coalesce(sum(inj), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum(kil), 0) AS BIGINT) AS killed
FROM (
  SELECT {sql_norm_name('on_street_name')} AS street,
         {sql_int('number_of_persons_injured')} AS inj,
         {sql_int('number_of_persons_killed')} AS kil
  FROM crash_reports WHERE collision_id IS NOT NULL AND on_street_name IS NOT NULL
) WHERE street IS NOT NULL
GROUP BY street ORDER BY killed DESC, crashes DESC, street LIMIT 10
"""

CASUALTY_SUMS_BY_BOROUGH_SQL = f"""
SELECT borough, count(*) AS crashes,
       CAST(sum({sql_int('number_of_persons_injured')}) AS BIGINT) AS injured,
       CAST(sum({sql_int('number_of_persons_killed')}) AS BIGINT) AS killed
FROM crash_reports GROUP BY borough
"""
