"""What lies near a crash: earlier crashes, the borough and position of its place, severe areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.common import count_if
from crashlens.functions.parsing import minute_of_day, to_double, us_date
from crashlens.functions.severity import is_severe, severity
from crashlens.functions.text import normalise_name
from crashlens.plans.severity import typed_counts
from crashlens.plans.sqltext import sql_double, sql_norm_name, sql_severity, sql_timestamp, sql_us_date
from crashlens.schema import BOROUGHS, RAW_COLUMNS
from crashlens.workspace import cut_lineage

EARTH_RADIUS_M = 6_371_000
#: A crash may have caused those up to an hour later and a kilometre away.
WITHIN_MINUTES = 60
WITHIN_M = 1_000

# Crashes are compared within cells of about four kilometres and two hours.
CELL_DEGREES = 0.036
CELL_MINUTES = 120
MINUTES_A_DAY = 1440

#: Map cells per degree, and up to how many cells are sent to every task.
CELLS_PER_DEGREE = 100
FEW_CELLS = 100_000


def is_placed(latitude: Column, longitude: Column) -> Column:
    """True for a point on the globe that is not the (0, 0) placeholder."""
    on_globe = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(on_globe & ((latitude != 0) | (longitude != 0)), F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points along the surface of the earth."""
    half_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    half_lon = F.sin(F.radians(lon_b - lon_a) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cells_around(band: Column) -> Column:
    """Into how many cells a band of latitude is cut all around the globe: fewer towards the poles."""
    return F.greatest(F.lit(1), F.floor(F.cos(F.radians(band * CELL_DEGREES)) * 360 / CELL_DEGREES))


def _column_of(longitude: Column, band: Column) -> Column:
    return F.floor((longitude + 180) / 360 * _cells_around(band))


def in_cells(points: DataFrame) -> DataFrame:
    """``points`` (lat, lon, minute) with the cell of place and time each lies in."""
    band = F.floor(F.col("lat") / CELL_DEGREES)
    column = F.pmod(_column_of(F.col("lon"), band), _cells_around(band))
    return points.withColumns({"band": band, "column": column, "slot": F.floor(F.col("minute") / CELL_MINUTES)})


def secondary_crashes(crashes: DataFrame, within_m: int = WITHIN_M, within_minutes: int = WITHIN_MINUTES) -> DataFrame:
    """Crashes that happened shortly after and close to another one.

    Per crash id: how many other crashes it follows within ``within_minutes`` and
    ``within_m``, and the latest of them with the minutes since then; of several,
    the first id in text order.

    Every crash lies in one cell of place and time and is compared with the
    earlier crashes whose surroundings reach into it, so no two distant crashes
    meet. Time is part of the cell, which spreads a busy corner over many tasks.
    Both sides grow with the export, so they are joined by merge and neither is
    sent whole to every task.
    """
    day = F.datediff(us_date("crash_date"), F.lit("1970-01-01").cast("date"))
    points = crashes.select(
        "collision_id",
        to_double("latitude").alias("lat"),
        to_double("longitude").alias("lon"),
        (day * MINUTES_A_DAY + minute_of_day("crash_time")).alias("minute"),
    ).distinct()
    points = cut_lineage(points.where(F.col("collision_id").isNotNull() & F.col("minute").isNotNull() & is_placed(F.col("lat"), F.col("lon"))))

    # How far the surroundings of a crash reach in degrees; eastwards more the nearer the pole.
    reach = math.degrees(within_m / EARTH_RADIUS_M) * 1.000001
    widest = F.cos(F.radians(F.least(F.lit(90.0), F.abs("lat") + reach)))
    aside = F.degrees(2 * F.asin(F.least(F.lit(1.0), math.sin(math.radians(reach) / 2) / F.greatest(widest, F.lit(1e-12)))))
    first, last = _column_of(F.col("lon") - aside, F.col("band")), _column_of(F.col("lon") + aside, F.col("band"))
    around = _cells_around(F.col("band"))
    earlier = (
        points.select(
            *(F.col(c).alias(f"{c}_0") for c in points.columns), "lat", "lon", "minute",
            F.explode(F.sequence(F.floor((F.col("lat") - reach) / CELL_DEGREES), F.floor((F.col("lat") + reach) / CELL_DEGREES))).alias("band"),
        )
        .withColumn("column", F.explode(F.sequence(first, F.least(last, first + around - 1))))
        .withColumn("column", F.pmod("column", around))
        .withColumn("slot", F.explode(F.sequence(F.floor((F.col("minute") + 1) / CELL_MINUTES), F.floor((F.col("minute") + within_minutes) / CELL_MINUTES))))
        .drop("lat", "lon", "minute")
    )
    gap = F.col("minute") - F.col("minute_0")
    follows = (
        gap.between(1, within_minutes)
        & (F.col("collision_id") != F.col("collision_id_0"))
        & (distance_m(F.col("lat_0"), F.col("lon_0"), F.col("lat"), F.col("lon")) <= within_m)
    )
    pairs = in_cells(points).hint("merge").join(earlier, ["band", "column", "slot"]).where(follows)
    nearest = pairs.groupBy("collision_id", "collision_id_0").agg(F.min(gap).cast("int").alias("minutes_after"))
    return (
        nearest.groupBy("collision_id")
        .agg(F.min(F.struct("minutes_after", "collision_id_0")).alias("latest"), F.count(F.lit(1)).alias("earlier_crashes"))
        .select("collision_id", F.col("latest.collision_id_0").alias("primary_id"), "latest.minutes_after", "earlier_crashes")
    )


def known_borough(borough: Column) -> Column:
    """The borough a label names, whatever its case and outer white space; else NULL."""
    name = F.upper(F.regexp_replace(borough, r"(?U)^\s+|\s+$", ""))
    return F.when(name.isin(*BOROUGHS), name)


def complete_boroughs(crashes: DataFrame, few_cells: int = FEW_CELLS) -> DataFrame:
    """The export with two more columns: each crash's borough and how it is known.

    A crash without a known borough gets the one that most crashes around it
    name, within a map cell of about a kilometre; of equally frequent ones the
    alphabetically first. ``borough_source`` is 'reported', 'location' or 'none'.

    Only crashes that need it look their cell up. Up to ``few_cells`` cells go to
    every task, so a busy cell stays spread as it was read; more are joined by a
    shuffle, in which adaptive execution splits the busy ones.
    """
    latitude, longitude = to_double("latitude"), to_double("longitude")
    cell = [F.floor(c * CELLS_PER_DEGREE).alias(name) for c, name in ((latitude, "_lat"), (longitude, "_lon"))]
    placed = is_placed(latitude, longitude)
    known = known_borough(F.col("borough"))
    named = crashes.select(*cell, known.alias("full_borough"), placed.alias("placed")).where("placed AND full_borough IS NOT NULL")
    counts = named.groupBy("_lat", "_lon", "full_borough").agg(F.count(F.lit(1)).alias("n"))
    leading = F.min(F.struct((-F.col("n")).alias("n"), "full_borough")).alias("best")
    cells = cut_lineage(counts.groupBy("_lat", "_lon").agg(leading).select("_lat", "_lon", "best.full_borough"))
    if cells.count() <= few_cells:
        cells = F.broadcast(cells)

    searching = known.isNull() & placed
    found = crashes.where(searching).select("*", *cell).join(cells, ["_lat", "_lon"], "left")
    source = F.when(F.col("full_borough").isNotNull(), "location").otherwise("none")
    plain = crashes.where(~searching).select(*RAW_COLUMNS, known.alias("full_borough"))
    return found.select(*RAW_COLUMNS, "full_borough", source.alias("borough_source")).unionByName(
        plain.withColumn("borough_source", F.when(F.col("full_borough").isNotNull(), "reported").otherwise("none"))
    )


def _intersection() -> list[Column]:
    """The two streets of a crash in text order, NULL if it does not name both."""
    streets = [normalise_name(c) for c in ("on_street_name", "cross_street_name")]
    both = streets[0].isNotNull() & streets[1].isNotNull()
    return [F.when(both, F.least(*streets)).alias("_street_a"), F.when(both, F.greatest(*streets)).alias("_street_b")]


def complete_coordinates(crashes: DataFrame, few_places: int = FEW_CELLS) -> DataFrame:
    """The export with three more columns: each crash's position and how it is known.

    A crash without usable coordinates gets the median latitude and the median
    longitude of the crashes at the same intersection, however its streets are
    ordered and written. ``position_source`` is 'reported', 'intersection' or 'none'.

    Equal positions are counted together before the medians are taken, and only
    crashes that need it look their intersection up, as in :func:`complete_boroughs`.
    """
    latitude, longitude = to_double("latitude"), to_double("longitude")
    placed, key = is_placed(latitude, longitude), ["_street_a", "_street_b"]
    rows = crashes.where(placed).select(*_intersection(), latitude.alias("lat"), longitude.alias("lon")).where("_street_a IS NOT NULL")
    counts = rows.groupBy(*key, "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    places = cut_lineage(
        counts.groupBy(*key).agg(F.percentile("lat", 0.5, F.col("n")).alias("full_latitude"), F.percentile("lon", 0.5, F.col("n")).alias("full_longitude"))
    )
    if places.count() <= few_places:
        places = F.broadcast(places)

    named = F.col("_street_a").isNotNull()
    lost = crashes.where(~placed).select(*RAW_COLUMNS, *_intersection())
    found = lost.where(named).join(places, key, "left").select(*RAW_COLUMNS, "full_latitude", "full_longitude")
    source = F.when(F.col("full_latitude").isNotNull(), "intersection").otherwise("none")
    nowhere = lost.where(~named).select(*RAW_COLUMNS, *(F.lit(None).cast("double").alias(c) for c in ("full_latitude", "full_longitude")))
    reported = crashes.where(placed).select(*RAW_COLUMNS, latitude.alias("full_latitude"), longitude.alias("full_longitude"))
    return found.unionByName(nowhere).withColumn("position_source", source).unionByName(reported.withColumn("position_source", F.lit("reported")))


def severe_crash_clusters(crashes: DataFrame) -> DataFrame:
    """Per map cell, its crashes and how far the severe ones around it exceed chance.

    ``z_score`` compares the severe crashes of a cell and its neighbours with what
    as many cells have on average, in standard deviations: a cell that is busy by
    itself stays low, an area in which severe crashes pile up gets high. It is NULL
    where all cells are equal or next to each other. Every cell adds its count to
    at most nine cells, whatever the number of crashes in it.
    """
    latitude, longitude = to_double("latitude"), to_double("longitude")
    rows = typed_counts(crashes.where(is_placed(latitude, longitude))).select(
        F.floor(latitude * CELLS_PER_DEGREE).alias("cell_lat"), F.floor(longitude * CELLS_PER_DEGREE).alias("cell_lon"),
        is_severe(severity()).alias("severe"),
    )
    cells = rows.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("crashes"), count_if(F.col("severe")).alias("severe_crashes"))
    cells = cut_lineage(cells)
    n, mean, spread = cells.agg(F.count(F.lit(1)), F.avg("severe_crashes"), F.stddev_pop("severe_crashes")).first()
    nearby = F.array(F.lit(-1), F.lit(0), F.lit(1))
    added = cells.select("cell_lat", "cell_lon", "severe_crashes", F.explode(nearby).alias("north")).select("*", F.explode(nearby).alias("east"))
    around = added.groupBy((F.col("cell_lat") + F.col("north")).alias("cell_lat"), (F.col("cell_lon") + F.col("east")).alias("cell_lon"))
    around = around.agg(F.count(F.lit(1)).alias("w"), F.sum("severe_crashes").alias("x"))
    excess = F.col("x") - F.col("w") * F.lit(mean)
    chance = F.lit(spread) * F.sqrt(F.col("w") * (F.lit(n) - F.col("w")) / F.lit(max(n - 1, 1)))
    return cells.join(around, ["cell_lat", "cell_lon"]).select(
        "cell_lat", "cell_lon", "crashes", "severe_crashes", F.try_divide(excess, chance).cast("double").alias("z_score")
    )


_LAT, _LON = sql_double("latitude"), sql_double("longitude")
_PLACED = f"coalesce({_LAT} BETWEEN -90 AND 90 AND {_LON} BETWEEN -180 AND 180 AND NOT ({_LAT} = 0 AND {_LON} = 0), false)"
_STAMP = sql_timestamp(sql_us_date("crash_date"), "crash_time")

SECONDARY_CRASHES_SQL = f"""
WITH p AS (
  SELECT DISTINCT collision_id AS id, {_LAT} AS lat, {_LON} AS lon, CAST(epoch({_STAMP}) AS BIGINT) // 60 AS t
  FROM crash_reports WHERE collision_id IS NOT NULL AND {_STAMP} IS NOT NULL AND {_PLACED}
), pairs AS (
  SELECT b.id, a.id AS earlier, min(b.t - a.t) AS gap
  FROM p b JOIN p a ON a.t >= b.t - 60 AND a.t <= b.t - 1
  WHERE a.id <> b.id AND 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 1000
  GROUP BY 1, 2
)
SELECT id AS collision_id, arg_min(earlier, (gap, earlier)) AS primary_id,
       CAST(min(gap) AS INTEGER) AS minutes_after, count(*) AS earlier_crashes
FROM pairs GROUP BY id
"""

_NAME = "upper(trim(borough, ' \t\n\r'))"
_KNOWN = f"(CASE WHEN {_NAME} IN ({', '.join(repr(b) for b in BOROUGHS)}) THEN {_NAME} END)"
_CELL = f"floor({_LAT} * 100), floor({_LON} * 100)"

COMPLETE_BOROUGHS_SQL = f"""
WITH counts AS (
  SELECT {_CELL.replace(',', ' AS a,')} AS o, {_KNOWN} AS b, count(*) AS n
  FROM crash_reports WHERE {_PLACED} AND {_KNOWN} IS NOT NULL GROUP BY ALL
), cells AS (SELECT a, o, arg_min(b, (-n, b)) AS b FROM counts GROUP BY a, o)
SELECT {', '.join('r.' + c for c in RAW_COLUMNS)}, coalesce(known, cells.b) AS full_borough,
       CASE WHEN known IS NOT NULL THEN 'reported' WHEN cells.b IS NOT NULL THEN 'location' ELSE 'none' END AS borough_source
FROM (SELECT *, {_KNOWN} AS known, {_PLACED} AS placed, {_CELL.replace(',', ' AS a,')} AS o FROM crash_reports) r
LEFT JOIN cells ON r.placed AND r.a = cells.a AND r.o = cells.o
"""

_A, _B = sql_norm_name("on_street_name"), sql_norm_name("cross_street_name")

COMPLETE_COORDINATES_SQL = f"""
WITH r AS (
  SELECT *, {_PLACED} AS placed, {_LAT} AS lat, {_LON} AS lon,
         CASE WHEN {_A} IS NOT NULL AND {_B} IS NOT NULL THEN list_sort([{_A}, {_B}]) END AS streets FROM crash_reports
), m AS (SELECT streets, median(lat) AS lat, median(lon) AS lon FROM r WHERE placed AND streets IS NOT NULL GROUP BY streets)
SELECT {', '.join('r.' + c for c in RAW_COLUMNS)}, CASE WHEN placed THEN r.lat ELSE m.lat END AS full_latitude,
       CASE WHEN placed THEN r.lon ELSE m.lon END AS full_longitude,
       CASE WHEN placed THEN 'reported' WHEN m.lat IS NOT NULL THEN 'intersection' ELSE 'none' END AS position_source
FROM r LEFT JOIN m ON r.streets = m.streets
"""

SEVERE_CRASH_CLUSTERS_SQL = f"""
WITH c AS (
  SELECT CAST(floor({_LAT} * 100) AS BIGINT) AS a, CAST(floor({_LON} * 100) AS BIGINT) AS o, count(*) AS crashes,
         count(*) FILTER (WHERE {sql_severity()} IN ('Fatality', 'Serious Injury')) AS s
  FROM crash_reports WHERE {_PLACED} GROUP BY 1, 2
), g AS (SELECT count(*) AS n, avg(s) AS m, stddev_pop(s) AS d FROM c)
SELECT c.a AS cell_lat, c.o AS cell_lon, any_value(c.crashes) AS crashes, any_value(c.s) AS severe_crashes,
       (sum(b.s) - count(*) * any_value(m)) / nullif(any_value(d) * sqrt(count(*) * (any_value(n) - count(*)) / (any_value(n) - 1)), 0) AS z_score
FROM c JOIN c b ON abs(c.a - b.a) <= 1 AND abs(c.o - b.o) <= 1, g GROUP BY 1, 2
"""
