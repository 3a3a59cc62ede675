"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import saved


def _hang_on_smallest(arcs: DataFrame) -> DataFrame:
    """For arcs (a, b): per a, the smallest node among a and its b's, joined to each arc."""
    roots = arcs.groupBy("a").agg(F.min("b").alias("least"))
    return arcs.join(roots, "a").withColumn("least", F.least("a", "least"))


def _signature(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node of its component.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller ones too. Every step is a
    grouping with partial aggregation and a join, and ends in a table in the
    shared folder. No links give no rows; loops and repeated links do no harm.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang_on_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = _hang_on_smallest(large)
        small = hung.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("arc"))
        links = saved(
            small.select(F.col("arc.b").alias("a"), F.col("arc.least").alias("b")).filter("a != b").distinct(), "links"
        )
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
