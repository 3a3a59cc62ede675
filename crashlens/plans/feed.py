"""The JSON feed: curation, extraction after the cursor, audits and the merge.

Feed records carry landing columns (file, page, row, fetch time) besides the
29 record fields. A crash can be delivered again in a later page, unchanged or
amended; the later fetch is the newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parsing import is_bad_double, is_bad_int, is_valid_time, iso_date, to_long
from crashlens.functions.common import any_of
from crashlens.operators.cleaning import curate_feed
from crashlens.operators.rows import newest_per_key
from crashlens.plans.audits import with_reasons
from crashlens.plans.sqltext import COUNTS, sql_bigint, sql_curated, sql_double, sql_hour, sql_iso_date
from crashlens.schema import COUNT_COLUMNS, CURATED_COLUMNS, CURATED_SCHEMA, FEED_RECORD_COLUMNS
from crashlens.sinks.versioned import VersionedTable
from crashlens.sinks.writers import write_parquet
from crashlens.workspace import cut_lineage

# Newest version first: latest fetch, then later file, then higher row.
VERSION_ORDER = ["fetched_at", "file_name", "row_no"]


def records(feed: DataFrame) -> DataFrame:
    """The 29 record fields, landing columns dropped."""
    return feed.select(*FEED_RECORD_COLUMNS)


def after_cursor(feed: DataFrame, cursor: str) -> DataFrame:
    """Feed rows whose ISO crash date is strictly after ``cursor`` (yyyy-MM-dd).

    A plain text comparison against the following day is added in front of the
    exact date test: it is a superset of the answer for well-formed dates and,
    unlike the parsed date, can be pushed into the Parquet scan to skip row
    groups.
    """
    next_day = F.date_format(F.date_add(F.to_date(F.lit(cursor)), 1), "yyyy-MM-dd")
    return feed.where(
        (F.col("crash_date") >= next_day) & (iso_date("crash_date") > F.to_date(F.lit(cursor)))
    )


def batch_stats(batch: DataFrame, cursor: str) -> DataFrame:
    """One row: batch rows, latest crash date, and the cursor the next run uses
    (the latest date, or ``cursor`` unchanged when the batch is empty)."""
    stats = batch.agg(
        F.count(F.lit(1)).alias("row_count"), F.max(iso_date("crash_date")).alias("max_crash_date")
    )
    return stats.withColumn(
        "next_cursor",
        F.coalesce(F.date_format("max_crash_date", "yyyy-MM-dd"), F.lit(cursor)),
    )


def latest_versions(feed: DataFrame, with_fetch_time: bool = False) -> DataFrame:
    """The newest curated version of every crash in the feed, one row per id.

    Rows whose id is not an integer are left out. Curation is a projection, so
    it runs before the aggregation that picks the newest version per id.
    """
    curated = curate_feed(feed, keep=VERSION_ORDER).where(F.col("collision_id").isNotNull())
    newest = newest_per_key(curated, "collision_id", VERSION_ORDER)
    cols = [*CURATED_COLUMNS, "fetched_at"] if with_fetch_time else CURATED_COLUMNS
    return newest.select(*cols)


def resent_records(feed: DataFrame) -> DataFrame:
    """Crashes delivered more than once: deliveries, distinct versions, first
    and last fetch.

    Two partial aggregations: per (id, version) and then per id, so a crash
    sent very many times never gathers its rows in one place.
    """
    fields = [c for c in FEED_RECORD_COLUMNS if c != "collision_id"]
    per_version = (
        feed.where(F.col("collision_id").isNotNull())
        .groupBy("collision_id", *fields)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )
    per_id = per_version.groupBy("collision_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )
    return per_id.where(F.col("deliveries") > 1)


def amendment_changes(feed: DataFrame) -> DataFrame:
    """For each crash delivered more than once, every record field whose text
    differs between its first and its newest delivery (NULL equal to NULL).

    The first and newest versions come from one aggregation per id (``min_by``
    and ``max_by`` over the version order), partial before the shuffle, so a
    crash sent very many times is never gathered in one place.
    """
    fields = [c for c in FEED_RECORD_COLUMNS if c not in ("collision_id", "location")]
    order = F.struct(*VERSION_ORDER)
    record = F.struct(*[F.col(c) for c in fields])
    per_id = (
        feed.where(F.col("collision_id").isNotNull())
        .groupBy("collision_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min_by(record, order).alias("_first"),
            F.max_by(record, order).alias("_newest"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("deliveries") > 1)
    )
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"_first.{c}").alias("first_value"),
                F.col(f"_newest.{c}").alias("newest_value"),
            )
            for c in fields
        ]
    )
    return (
        per_id.select("collision_id", "deliveries", "first_fetched", "last_fetched", F.inline(changes))
        .where(~F.col("first_value").eqNullSafe(F.col("newest_value")))
        .select("collision_id", "field", "first_value", "newest_value", "deliveries", "first_fetched", "last_fetched")
    )


def missed_late_rows(feed: DataFrame, cursor: str, loaded: DataFrame) -> DataFrame:
    """Feed records the date cursor never loads: dated on or before ``cursor``
    and whose id is absent from the loaded table."""
    rows = feed.select(
        to_long("collision_id").alias("collision_id"),
        iso_date("crash_date").alias("crash_date"),
        "fetched_at",
    ).where(
        F.col("collision_id").isNotNull() & (F.col("crash_date") <= F.to_date(F.lit(cursor)))
    )
    # One row per loaded id on the build side, however often the id was loaded.
    loaded_ids = loaded.select("collision_id").where(F.col("collision_id").isNotNull()).distinct()
    missed = rows.join(loaded_ids, "collision_id", "left_anti")
    return missed.withColumn(
        "days_late", F.datediff(F.to_date("fetched_at"), F.col("crash_date")).cast("int")
    )


def absent_keys(feed: DataFrame) -> DataFrame:
    """(file, field) pairs where the field is NULL on every record of the file.

    One aggregation per file counts the non-NULL values of every field; the
    fields with none are then listed.
    """
    per_file = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.col(c)).alias(c) for c in FEED_RECORD_COLUMNS],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("present")) for c in FEED_RECORD_COLUMNS]
    )
    return (
        per_file.select("file_name", "records", F.inline(pairs))
        .where(F.col("present") == 0)
        .select("file_name", "field", "records")
    )


FEED_RULES = {
    "null_id": lambda: F.col("collision_id").isNull(),
    "bad_id": lambda: is_bad_int("collision_id"),
    "bad_date": lambda: iso_date("crash_date").isNull(),
    "bad_time": lambda: ~is_valid_time("crash_time"),
    "bad_count": lambda: any_of([is_bad_int(c) for c in COUNT_COLUMNS]),
    "bad_coordinates": lambda: is_bad_double("latitude") | is_bad_double("longitude"),
}


def feed_violations(feed: DataFrame) -> DataFrame:
    """Feed rows with one ``reason`` per validation rule they break."""
    return with_reasons(feed, {name: rule() for name, rule in FEED_RULES.items()})


def merge_into(loaded: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into a curated table by collision id.

    Every id in the feed gets its newest curated version; ids only in the
    table keep one of their rows; table rows without an id stay as they are.
    Feed rows whose id is not an integer are not merged (see
    :func:`unmergeable`). Merging the same feed again changes nothing. The newest
    versions are computed once and kept for the joins.
    """
    newest = cut_lineage(latest_versions(feed))
    feed_ids = newest.select("collision_id")
    keyed = loaded.where(F.col("collision_id").isNotNull())
    only_loaded = keyed.join(feed_ids, "collision_id", "left_anti")
    kept = newest_per_key(only_loaded, "collision_id", [c for c in CURATED_COLUMNS if c != "collision_id"])
    unkeyed = loaded.where(F.col("collision_id").isNull())
    return newest.unionByName(kept).unionByName(unkeyed)


def merge_feed(table: VersionedTable, feed: DataFrame, set_aside: str) -> None:
    """Replace the rows of a curated table by those with the whole feed merged in.

    Readers see the old rows until all new ones are written. Feed rows that
    cannot be merged go to the Parquet folder ``set_aside``.
    """
    write_parquet(unmergeable(feed), set_aside)
    table.replace(merge_into(table.read(CURATED_SCHEMA), feed))


def unmergeable(feed: DataFrame) -> DataFrame:
    """Feed rows set aside by the merge: an id that is present but not an integer."""
    return feed.where(is_bad_int("collision_id"))


_D = sql_iso_date("crash_date")

FEED_RESENT_RECORDS_SQL = f"""
WITH v AS (
  SELECT collision_id, count(*) AS n, min(fetched_at) AS f, max(fetched_at) AS l
  FROM feed_pages WHERE collision_id IS NOT NULL
  GROUP BY collision_id, {', '.join(c for c in FEED_RECORD_COLUMNS if c != 'collision_id')}
)
SELECT collision_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
       min(f) AS first_fetched, max(l) AS last_fetched
FROM v GROUP BY collision_id HAVING sum(n) > 1
"""

MISSED_LATE_ROWS_SQL = f"""
SELECT {sql_bigint('f.collision_id')} AS collision_id, {sql_iso_date('f.crash_date')} AS crash_date,
       f.fetched_at,
       CAST(date_diff('day', {sql_iso_date('f.crash_date')}, CAST(f.fetched_at AS DATE)) AS INTEGER) AS days_late
FROM feed_pages f
WHERE {sql_bigint('f.collision_id')} IS NOT NULL
  AND {sql_iso_date('f.crash_date')} <= (SELECT CAST(last_collision_date AS DATE) FROM load_state)
  AND {sql_bigint('f.collision_id')} NOT IN (SELECT collision_id FROM warehouse_collisions WHERE collision_id IS NOT NULL)
"""

FEED_ABSENT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT file_name, '{c}' AS field, count(*) AS records FROM feed_pages GROUP BY file_name HAVING count({c}) = 0"
    for c in FEED_RECORD_COLUMNS
)

_FEED_RULES_SQL = {
    "null_id": "collision_id IS NULL",
    "bad_id": f"collision_id IS NOT NULL AND {sql_bigint('collision_id')} IS NULL",
    "bad_date": f"{_D} IS NULL",
    "bad_time": f"{sql_hour('crash_time')} IS NULL",
    "bad_count": "(" + " OR ".join(f"({c} IS NOT NULL AND {sql_bigint(c)} IS NULL)" for c in COUNTS) + ")",
    "bad_coordinates": (
        f"((latitude IS NOT NULL AND {sql_double('latitude')} IS NULL) OR "
        f"(longitude IS NOT NULL AND {sql_double('longitude')} IS NULL))"
    ),
}
QUARANTINE_FEED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT file_name, row_no, '{name}' AS reason FROM feed_pages WHERE coalesce({cond}, false)"
    for name, cond in _FEED_RULES_SQL.items()
)

_CURSOR = "(SELECT CAST(last_collision_date AS DATE) FROM load_state)"

EXTRACT_AFTER_CURSOR_SQL = f"""
SELECT {', '.join(FEED_RECORD_COLUMNS)} FROM feed_pages WHERE {_D} > {_CURSOR}
"""

BATCH_STATS_SQL = f"""
SELECT count(*) AS row_count, max({_D}) AS max_crash_date,
       coalesce(strftime(max({_D}), '%Y-%m-%d'), (SELECT last_collision_date FROM load_state)) AS next_cursor
FROM feed_pages WHERE {_D} > {_CURSOR}
"""

FEED_LOCATION_SQL = (
    "CASE WHEN location IS NULL THEN NULL ELSE "
    "'{\"latitude\":\"' || location.latitude || '\",\"longitude\":\"' || location.longitude || '\"}' END"
)

CURATE_FEED_SQL = sql_curated("feed_pages", _D, FEED_LOCATION_SQL)

_OTHER = [c for c in CURATED_COLUMNS if c != "collision_id"]
FEED_UPSERT_MERGE_SQL = f"""
WITH c AS ({sql_curated('feed_pages', _D, FEED_LOCATION_SQL, extra='fetched_at AS _t, file_name AS _f, row_no AS _r')}),
newest AS (
  SELECT * EXCLUDE (_t, _f, _r, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY _t DESC, _f DESC, _r DESC) AS rn
    FROM c WHERE collision_id IS NOT NULL
  ) WHERE rn = 1
),
only_loaded AS (
  SELECT DISTINCT ON (collision_id) * FROM warehouse_collisions
  WHERE collision_id IS NOT NULL AND collision_id NOT IN (SELECT collision_id FROM newest)
  ORDER BY collision_id, {', '.join(f'{c} DESC NULLS LAST' for c in _OTHER)}
)
SELECT * FROM newest
UNION ALL SELECT * FROM only_loaded
UNION ALL SELECT * FROM warehouse_collisions WHERE collision_id IS NULL
"""

_AMENDED_FIELDS = [c for c in FEED_RECORD_COLUMNS if c not in ("collision_id", "location")]
FEED_AMENDMENT_CHANGES_SQL = f"""
WITH v AS (
  SELECT collision_id, count(*) AS deliveries,
         arg_min(struct_pack({', '.join(_AMENDED_FIELDS)}), (fetched_at, file_name, row_no)) AS f,
         arg_max(struct_pack({', '.join(_AMENDED_FIELDS)}), (fetched_at, file_name, row_no)) AS n,
         min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
  FROM feed_pages WHERE collision_id IS NOT NULL GROUP BY collision_id HAVING count(*) > 1
)
""" + " UNION ALL ".join(
    f"SELECT collision_id, '{c}' AS field, f.{c} AS first_value, n.{c} AS newest_value, deliveries, "
    f"first_fetched, last_fetched FROM v WHERE f.{c} IS DISTINCT FROM n.{c}"
    for c in _AMENDED_FIELDS
)
