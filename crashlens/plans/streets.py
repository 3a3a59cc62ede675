"""Street networks: streets linked by intersections where crashes occurred.

Connected components are found by repeated min-label spreading over the edge
list, a standard iterative DataFrame job. Every round joins each street's
neighbours' labels (one shuffle on the edge list), keeps the smallest, and then
jumps each label to its own label's label, which shortens long chains in
logarithmically many rounds. Rounds are checkpointed so the plan never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import normalise_name
from crashlens.workspace import cut_lineage

# Up to how many labels are sent to every task.
FEW_LABELS = 100_000


def street_graph(crashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every normalised street name) and undirected edges between the
    on- and cross-street of each crash where both exist."""
    names = crashes.select(
        normalise_name("on_street_name").alias("a"), normalise_name("cross_street_name").alias("b")
    )
    nodes = (
        names.select(F.col("a").alias("street"))
        .union(names.select(F.col("b").alias("street")))
        .where(F.col("street").isNotNull())
        .distinct()
    )
    pairs = names.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = (
        pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .union(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        .distinct()
    )
    return nodes, edges


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(street, component): the smallest name connected to each street.

    Labels only ever get smaller, so the rounds end: the last changes none. Only
    labels that have a smaller one themselves are looked up. A label that most
    streets have settled on is none of them, and as long as they are few they go
    to every task, so its streets stay spread as they are.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(nodes.select("street", F.col("street").alias("component")))
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("street", "dst"), "dst")
            .groupBy(F.col("src").alias("street"))
            .agg(F.min("component").alias("offer"))
        )
        spread = cut_lineage(
            labels.join(offered, "street", "left").select(
                "street",
                F.col("component").alias("before"),
                F.least("component", F.coalesce("offer", "component")).alias("component"),
            )
        )
        moved = spread.where(F.col("component") != F.col("street"))
        passing = cut_lineage(
            moved.select(F.col("street").alias("component"), F.col("component").alias("jump")).join(
                spread.select("component").distinct(), "component", "left_semi"
            )
        )
        waiting = passing.count()
        if waiting == 0:
            labels = spread.select("street", "component")
            if spread.where(F.col("component") != F.col("before")).isEmpty():
                return labels
            continue
        if waiting <= FEW_LABELS:
            passing = F.broadcast(passing)
        labels = spread.join(passing, "component", "left").select("street", F.coalesce("jump", "component").alias("component"))


def street_network_components(crashes: DataFrame) -> DataFrame:
    """Every normalised street with the component it belongs to."""
    nodes, edges = street_graph(crashes)
    return components(nodes, edges)
