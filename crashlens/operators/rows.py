"""Whole-row operators: distinct rows, surplus copies, newest version per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.workspace import cut_lineage

# Copies of one row are generated in chunks of at most this many rows, so a row
# repeated millions of times is spread over many tasks instead of one.
REPLICATE_CHUNK = 100_000

# Digests of repeated rows are looked up in this many groups; up to FEW_REPEATED
# of them, 8 bytes each, are sent to every task.
DIGEST_GROUPS = 1 << 16
FEW_REPEATED = 4_000_000


def split_repeated(df: DataFrame, few: int = FEW_REPEATED) -> tuple[DataFrame | None, DataFrame]:
    """The rows of ``df`` that surely occur once, and all others.

    Only a digest of each row is shuffled to find those that may occur again. Rows
    that share a digest by chance count as repeated, so the second part has to be
    compared in full. With more than ``few`` repeated digests that part is ``df``.
    """
    digest = F.xxhash64(*df.columns)
    repeated = df.select(digest.alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    group = F.pmod(F.col("digest"), F.lit(DIGEST_GROUPS)).alias("_group")
    groups = cut_lineage(repeated.groupBy(group).agg(F.collect_list("digest").alias("_digests")))
    if (groups.agg(F.sum(F.size("_digests"))).first()[0] or 0) > few:
        return None, df
    known = (F.pmod(digest, F.lit(DIGEST_GROUPS)) == F.col("_group")) & F.array_contains("_digests", digest)
    return df.join(F.broadcast(groups), known, "left_anti"), df.join(F.broadcast(groups), known, "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equal to NULL).

    Rows that occur once stay where they are read; only the others are shuffled
    and compared on all columns.
    """
    once, others = split_repeated(df)
    return others.distinct() if once is None else once.unionAll(others.distinct())


def row_counts(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def replicate(df: DataFrame, times: Column, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row ``times`` times (no row when ``times`` <= 0).

    Rows are first cut into chunks of at most ``chunk`` copies, the chunks are
    spread over the cluster by a round-robin repartition, and only then are the
    copies generated. A single row that must be repeated a third of the input's
    size is therefore written by many tasks, not one.
    """
    cols = df.columns
    n = times.cast("bigint")
    chunks = (
        df.withColumn("_n", n)
        .where(F.col("_n") > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk))))
        .withColumn("_len", F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk))
    )
    # Round-robin over the shuffle width; only rows that repeat are moved.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(width)
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_len")))).select(*cols)


def surplus_rows(df: DataFrame) -> DataFrame:
    """The copies beyond the first: a row occurring n times appears n-1 times.

    Equivalent to ``df.exceptAll(df.distinct())`` but in one aggregation over the
    rows that may be repeated, with the copies generated in parallel chunks.
    """
    counted = row_counts(split_repeated(df)[1], "_copies").where(F.col("_copies") > 1)
    return replicate(counted, F.col("_copies") - 1).select(*df.columns)


def newest_per_key(
    df: DataFrame, key: str, order: list[str], drop_null_keys: bool = True
) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (lexicographic).

    An aggregation of ``max_by`` over a struct of all columns: each task keeps
    only its newest row per key before the shuffle, so a key delivered very
    many times costs one row per task, and no group is ever gathered in full.
    """
    if drop_null_keys:
        df = df.where(F.col(key).isNotNull())
    others = [c for c in df.columns if c != key]
    ranked = df.select(
        key,
        F.struct(*[F.col(c) for c in order]).alias("_order"),
        F.struct(*[F.col(c) for c in others]).alias("_row"),
    )
    newest = ranked.groupBy(key).agg(F.max_by("_row", "_order").alias("_row"))
    return newest.select(key, "_row.*").select(*df.columns)
