"""Drop lines that an earlier document already holds.

The index of known lines is a set of sorted runs of line hashes on levels, like
a log-structured merge tree. A new batch of documents is merge-anti-joined with
the runs, and the lines that no run holds become a run of their own. When a
level has ``FANOUT`` runs they are merged into one run of the next level, so a
key lies in exactly one run and a batch never meets more than a few runs.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.llm.common import LAST_ID, hash_pair, lower_ascii, order_id, saved
from crashlens.workspace import run_folder

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_CHARS = 10
FANOUT = 4
BATCHES = 4
HASH = ["key_a", "key_b"]


class LineRuns:
    """Known line keys with the document that holds each first, in sorted runs."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def known(self) -> DataFrame | None:
        """Every key of every run, with its first document; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (key_a, key_b, holder) rows; keys already known keep their document."""
        fresh = lines.groupBy(*HASH).agg(F.min("holder").alias("holder"))
        known = self.known()
        if known is not None:
            fresh = fresh.hint("merge").join(known.select(*HASH), HASH, "left_anti")
        self.levels[0].append(self._write(fresh))
        self._compact()

    def _write(self, keys: DataFrame) -> DataFrame:
        folder = run_folder(self.spark, "line_runs")
        keys.sortWithinPartitions(*HASH).write.parquet(folder)
        return self.spark.read.schema(keys.schema).parquet(folder)

    def _compact(self) -> None:
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged = reduce(DataFrame.unionByName, self.levels[level]).repartition(*HASH)
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(merged))


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions."""
    out = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
        if gone:
            gone = set(gone)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES, fanout: int = FANOUT
) -> DataFrame:
    """Per row of ``docs``: ``row`` (its columns), ``n_lines``, ``n_dropped`` and ``kept``, the text left.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    A key of at least ``min_chars`` characters stays only in the document with
    the smallest doc_id that holds it, there as often as it occurs. Documents
    pass through the index in ``batches`` ranges of ascending doc_id.

    A null text is one empty line, as is an empty one. Rows that share a doc_id
    are one document; rows without one are a single document after all others.
    Other columns, whatever their names, are only carried in ``row``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"),
        order_id(F.col("doc_id")).alias("holder"),
        F.coalesce("text", F.lit("")).alias("body"),
    ).withColumn("version", F.xxhash64("body"))
    key = lower_ascii(F.btrim(F.col("line"), F.lit(WHITE_SPACE)))
    lines = (
        rows.select("holder", "version", F.posexplode(F.split("body", "\n")).alias("place", "line"))
        .withColumn("line", key)
        .filter(F.char_length("line") >= min_chars)
        .select("holder", "version", "place", *(h.alias(n) for h, n in zip(hash_pair(F.col("line")), HASH)))
    )
    lines = saved(lines, "lines")

    shares = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx(order_id(F.col("doc_id")), shares, 1000)).first()[0] if shares else []
    edges = sorted({-LAST_ID - 1, *(cuts or []), LAST_ID})
    index = LineRuns(spark, fanout)
    for low, high in zip(edges, edges[1:]):
        above = F.col("holder") >= low if low < -LAST_ID else F.col("holder") > low
        index.add(lines.filter(above & (F.col("holder") <= high)))

    repeats = (
        lines.join(index.known().withColumnRenamed("holder", "first"), HASH)
        .filter(F.col("holder") != F.col("first"))
        .groupBy("holder", "version")
        .agg(F.collect_set("place").alias("gone"))
    )
    return rows.join(repeats, ["holder", "version"], "left").select(
        "row",
        F.size(F.split("body", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("body")).otherwise(_without_lines("body", "gone")).alias("kept"),
    )
