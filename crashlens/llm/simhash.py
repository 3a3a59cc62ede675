"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint summarises a document's word shingles in 64 bits; documents whose
fingerprints differ in a few bits are linked. The search uses a hierarchical
index. Its upper nodes are masked bit patterns: the 64 bits fall into
``distance + 2`` blocks, and two fingerprints within the distance agree on two
whole blocks at least, so they meet under the node of some pair of blocks.
Below a node the fingerprints are sorted by Gray rank and cut into leaves, each
with the bits all its members share. Two leaves are compared only if their
shared bits leave room for the distance, so whole groups are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import order_id, saved
from crashlens.llm.components import components

SHINGLE = 4
DISTANCE = 4
SEED = 42
LEAF = 8
#: Fingerprints under one node that one task compares with as many others.
CELL = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is set if it is set in more than half of the hashes of the word shingles.

    Words are runs without ASCII white space, A-Z lower-cased; fewer than
    ``shingle`` words count as one shingle. No words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _node_masks(distance: int) -> list[int]:
    """One mask for each pair of the blocks of bits."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _gray_rank(x: np.ndarray) -> np.ndarray:
    """Where each word stands in the reflected Gray sequence."""
    rank = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _pairs_in_groups(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i <= j, of rows in the same group; rows lie together by group."""
    left = np.arange(len(group))
    step = 0
    while len(left):
        yield left, left + step
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]


def _near_pairs(group: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the fingerprints of a group within the distance."""
    turn = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    place = np.arange(len(group)) - np.repeat(turn, np.diff(np.r_[turn, len(group)]))
    leaf = np.flatnonzero(place % LEAF == 0)
    size = np.diff(np.r_[leaf, len(group)])
    common = np.bitwise_and.reduceat(bits, leaf)
    shared = ~(common ^ np.bitwise_or.reduceat(bits, leaf))
    slot = np.arange(LEAF)
    for a, b in _pairs_in_groups(group[leaf]):
        fits = np.bitwise_count((common[a] ^ common[b]) & shared[a] & shared[b]) <= distance
        a, b = a[fits], b[fits]
        for at in range(0, len(a), 1 << 15):
            x, y = a[at : at + (1 << 15), None, None], b[at : at + (1 << 15), None, None]
            i, j = np.broadcast_arrays(leaf[x] + slot[:, None], leaf[y] + slot)
            real = (slot[:, None] < size[x]) & (slot < size[y]) & (i < j)
            i, j = i[real], j[real]
            near = np.bitwise_count(bits[i] ^ bits[j]) <= distance
            yield i[near], j[near]


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The roots after linking i and j; a root is the smallest index of its set."""
    while len(i):
        a, b = root[i], root[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        open_ = low != high
        i, j, low, high = i[open_], j[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _linker(distance: int):
    """Links within the cells of a partition, as few as hold each set together."""

    def link(node: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((_gray_rank(bits), node))
        node, bits = node[order], bits[order]
        alone = np.r_[True, node[1:] != node[:-1]] & np.r_[node[1:] != node[:-1], True]
        node, bits = node[~alone], bits[~alone]
        root = np.arange(len(node))
        if len(node):
            for i, j in _near_pairs(node, bits, distance):
                root = _joined(root, i, j)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([pa.array(bits[linked].view(np.int64)), pa.array(bits[root[linked]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:  # rows come sorted by cell; the last cell may go on in the next batch
            node = np.r_[node, batch.column(0).to_numpy()]
            bits = np.r_[bits, batch.column(1).to_numpy().view(np.uint64)]
            if len(node) and node[-1] != node[0] and len(node) >= 1 << 18:
                cut = int(np.searchsorted(node, node[-1]))
                yield link(node[:cut], bits[:cut])
                node, bits = node[cut:], bits[cut:]
        yield link(node, bits)

    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, cell: int = CELL) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``bits``) that hold together
    every set connected by differences of at most ``distance`` bits.

    A node with more than ``cell`` fingerprints is dealt out: each pair of its
    shares meets in a task of its own, so no task holds a whole large node.
    """
    nodes = F.array(*(F.xxhash64(F.lit(m), F.col("bits").bitwiseAND(F.lit(_signed(mask)))) for m, mask in enumerate(_node_masks(distance))))
    held = prints.select("bits", F.explode(nodes).alias("node"))
    large = held.groupBy("node").count().filter(F.col("count") > cell)
    large = large.select("node", F.ceil(F.col("count") / cell).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("bits"), F.col("shares")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    dealt = (
        held.join(large, "node", "left")
        .fillna(1, ["shares"])
        .select("bits", "node", share.alias("mine"), partner.alias("other"))
        .select(F.xxhash64("node", F.least("mine", "other"), F.greatest("mine", "other")).alias("node"), "bits")
    )
    return dealt.repartition("node").sortWithinPartitions("node").mapInArrow(_linker(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``version`` (a hash of the text), ``bits``
    (the fingerprint), ``cluster`` (a number for its near-duplicate group) and
    ``component_id``, the smallest doc_id of that group.

    Documents are in one group if a chain of fingerprints, each at most
    ``distance`` bits from the next, leads from one to the other. Null, empty
    and blank texts have fingerprint zero and are linked like any other. A row
    without doc_id is grouped too; a group of only such rows has no
    component_id. Repeated rows each keep a line; other columns are not read.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(fingerprint(x.as_py(), shingle)) for x in texts], pa.int64())

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), prints("text").alias("bits"))
    marked = saved(named, "fingerprints")
    first = marked.groupBy("bits").agg(F.min(order_id(F.col("doc_id"))).alias("first"))
    roots = components(near_links(first.select("bits"), distance)).withColumnRenamed("node", "bits")
    placed = saved(first.join(roots, "bits", "left").withColumn("cluster", F.coalesce("root", "bits")), "clusters")
    groups = placed.join(placed.groupBy("cluster").agg(F.min("first").alias("component_id")), "cluster")
    whole = F.when(F.col("component_id") != order_id(F.lit(None)), F.col("component_id"))
    groups = groups.select("bits", "cluster", whole.alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", "version", "bits", "cluster", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id."""
    found = near_duplicates(docs, shingle, distance)
    chosen = found.groupBy("cluster").agg(F.min(F.struct(order_id(F.col("doc_id")).alias("holder"), "version")).alias("kept"))
    keys = ["holder", "version"]
    rows = docs.select(F.struct("*").alias("row"), order_id(F.col("doc_id")).alias("holder"), F.xxhash64("text").alias("version"))
    return rows.join(chosen.select("kept.*"), keys, "left_semi").dropDuplicates(keys).select("row.*")
