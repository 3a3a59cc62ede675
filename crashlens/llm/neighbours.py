"""Approximate nearest neighbours with one small-world graph per shard.

Each shard's vectors stand in random order, and level ``l`` of its graph covers
the first ``n / RATIO**l`` of them, so the whole hierarchy is a few flat arrays
of neighbour numbers. A search enters at the top level, which is small enough to
compare with every vector, and descends. Many vectors are inserted or searched
at once, step by step. Every query visits every shard and the shards' results
are merged by score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import saved

NEAREST = 20
#: Distinct vectors of a shard, and queries that one task searches.
SHARD_ROWS, BLOCK_ROWS = 16_384, 4_096
#: Neighbours of a node; vectors a level has for each one of the next.
DEGREE, RATIO = 24, 16
#: Candidates held while inserting and while searching.
WIDTH_BUILD, WIDTH_SEARCH = 64, 256
#: Vectors handled in step, and nodes each of them opens in a step.
TOGETHER, OPENED = 256, 4


def _beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes found for each query (-1 where fewer) with their products, best first."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links)), bool)
    node = np.full((len(queries), width + OPENED * links.shape[1]), -1)
    score = np.full(node.shape, -np.inf, np.float32)
    done = np.zeros(node.shape, bool)
    node[:, : start.shape[1]] = start
    score[:, : start.shape[1]] = np.where(start < 0, -np.inf, np.einsum("qnd,qd->qn", points[start], queries))
    seen[rows[:, None], np.maximum(start, 0)] = True
    active = rows
    while len(active):
        order = np.argsort(-score[active], axis=1)[:, :width]
        held = active[:, None]
        for table, empty in ((node, -1), (score, -np.inf), (done, False)):
            best = table[held, order]
            table[active] = empty
            table[active, :width] = best
        waiting = np.where(done[active, :width], -np.inf, score[active, :width])
        chosen = np.argpartition(-waiting, OPENED - 1, axis=1)[:, :OPENED]
        usable = np.take_along_axis(waiting, chosen, 1) > -np.inf
        going = usable.any(axis=1)
        active, chosen, usable = active[going], chosen[going], usable[going]
        if not len(active):
            break
        held = active[:, None]
        done[held, chosen] |= usable
        near = np.where(usable[:, :, None], links[node[held, chosen]], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[(near >= 0) & seen[held, near]] = -1
        at, slot = np.nonzero(near >= 0)
        fresh = near[at, slot]
        seen[active[at], fresh] = True
        node[held, width + np.arange(near.shape[1])] = near
        score[active[at], width + slot] = np.einsum("nd,nd->n", points[fresh], queries[active[at]])
    return node[:, :width], score[:, :width]


def _diverse(points: np.ndarray, near: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Up to DEGREE of each row's candidates: those closer to the point than to any chosen
    before, then the best of the rest. Rows come best first, -1 where empty."""
    vectors = points[near]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        blocked = (chosen & (between[:, j] > score[:, j, None])).any(axis=1)
        chosen[:, j] = ~blocked & (near[:, j] >= 0) & (chosen.sum(axis=1) < DEGREE)
    order = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :DEGREE]
    picked = np.take_along_axis(near, order, 1)
    return np.pad(picked, ((0, 0), (0, DEGREE - picked.shape[1])), constant_values=-1)


def _best_first(near: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)


def _link(points: np.ndarray, links: np.ndarray, fresh: np.ndarray, near: np.ndarray, score: np.ndarray) -> None:
    """Give new nodes their neighbours, and those neighbours the new nodes."""
    links[fresh] = _diverse(points, near, score)
    source = np.repeat(fresh, DEGREE)
    target = links[fresh].ravel()
    source, target = source[target >= 0], target[target >= 0]
    value = np.einsum("nd,nd->n", points[source], points[target])
    order = np.lexsort((-value, target))
    source, target = source[order], target[order]
    nodes, begin = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(begin, np.diff(np.r_[begin, len(target)]))
    kept = place < DEGREE
    offered = np.full((len(nodes), DEGREE), -1)
    offered[np.searchsorted(nodes, target[kept]), place[kept]] = source[kept]
    for at in range(0, len(nodes), 1024):
        node = nodes[at : at + 1024]
        both = np.sort(np.concatenate([links[node], offered[at : at + 1024]], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        value = np.where(both < 0, -np.inf, np.einsum("nkd,nd->nk", points[both], points[node]))
        links[node] = _diverse(points, *_best_first(both, value))


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """The neighbour arrays of all levels, the lowest first. Level ``l`` covers the first rows."""
    sizes = [len(points)]
    while sizes[-1] > 4 * TOGETHER:
        sizes.append(sizes[-1] // RATIO)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, DEGREE), -1, np.int32)
        first = min(size, 4 * TOGETHER)  # compared with each other in full
        fresh = np.arange(first)
        value = points[:first] @ points[:first].T
        value[fresh, fresh] = -np.inf
        near = np.argsort(-value, axis=1)[:, :WIDTH_BUILD]
        value = np.take_along_axis(value, near, 1)
        _link(points, links, fresh, np.where(value > -np.inf, near, -1), value)
        for at in range(first, size, TOGETHER):
            fresh = np.arange(at, min(size, at + TOGETHER))
            start = _entry(points, levels, points[fresh], at)
            _link(points, links, fresh, *_beam(points, links, points[fresh], start, WIDTH_BUILD))
        levels.insert(0, links)
    return levels


def _entry(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, below: int) -> np.ndarray:
    """Where to enter the next level: the best nodes of the levels above, all of them numbered under ``below``."""
    top = min(below, len(levels[-1]) if levels else 1)
    start = np.argsort(-(queries @ points[:top].T), axis=1)[:, :OPENED]
    for links in levels[-2::-1]:
        start = _beam(points, links, queries, start, WIDTH_BUILD // 4)[0][:, :OPENED]
    return np.where(start < below, start, 0)


def search_graph(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the ``count`` best points found for each query, -1 where there are fewer."""
    width = max(WIDTH_SEARCH, 2 * count)
    found = []
    for at in range(0, len(queries), TOGETHER):
        part = queries[at : at + TOGETHER]
        start = _entry(points, levels[1:], part, len(points)) if len(levels) > 1 else _entry(points, levels, part, len(points))
        found.append(_beam(points, levels[0], part, start, width)[0][:, :count])
    return np.concatenate(found)


def _flat(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), kind)


def _equal_length(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that the
    nearest by angle is the one with the largest product."""
    rest = np.sqrt(np.maximum(radius**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)


def _indexed(key, rows):
    """One row with the flat arrays of a shard."""
    shard, dims = (k.as_py() for k in key)
    vectors = _flat(rows["embedding"], np.float64).reshape(-1, dims)
    order = np.random.default_rng(shard).permutation(len(vectors))
    vectors, ids = vectors[order], [rows["ids"][i].as_py() for i in order.tolist()]
    radius = np.sqrt((vectors**2).sum(axis=1).max())
    levels = build_graph(_equal_length(vectors, radius))
    flat = {
        "vectors": vectors.tobytes(),
        "ids": np.array([i for own in ids for i in own], np.int64).tobytes(),
        "ends": np.cumsum([0, *map(len, ids)]).tobytes(),
        "links": np.concatenate(levels).astype(np.int32).tobytes(),
    }
    return pa.Table.from_pylist([{"shard": shard, "dims": dims, **flat, "levels": [len(x) for x in levels]}], INDEX_SCHEMA)


INDEX_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("dims", pa.int32()), *((n, pa.binary()) for n in ("vectors", "ids", "ends", "links")), ("levels", pa.list_(pa.int32()))]
)
FOUND_SCHEMA = pa.schema([("query_id", pa.int64()), ("query_no", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _searcher(count: int):
    def search(shard, queries):
        if not len(shard) or not len(queries):
            return FOUND_SCHEMA.empty_table()
        index = shard.to_pylist()[0]
        vectors = np.frombuffer(index["vectors"]).reshape(-1, index["dims"])
        ids, ends = np.frombuffer(index["ids"], np.int64), np.frombuffer(index["ends"], np.int64)
        levels = np.split(np.frombuffer(index["links"], np.int32).reshape(-1, DEGREE), np.cumsum(index["levels"])[:-1])
        asked = _flat(queries["embedding"], np.float64).reshape(-1, index["dims"])
        points = _equal_length(vectors, np.sqrt((vectors**2).sum(axis=1).max()))
        found = search_graph(points, levels, np.pad(asked, ((0, 0), (0, 1))).astype(np.float32), min(count + 1, len(points)))
        out = []
        for query, number, near, asking in zip(queries["vec_id"].to_pylist(), queries["query_no"].to_pylist(), found, asked):
            near = near[near >= 0]
            scores = (vectors[near] * asking).sum(axis=1)
            own = [(-s, i) for n, s in zip(near, scores.tolist()) for i in ids[ends[n] : ends[n + 1]].tolist() if i != query]
            out.extend((query, number, i, -s) for s, i in sorted(own)[:count])
        return pa.table([pa.array(c) for c in zip(*out)], schema=FOUND_SCHEMA) if out else FOUND_SCHEMA.empty_table()

    return search


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``count`` rows of
    ``vectors`` with the largest inner product found, ties by smaller vec_id.

    Both have vec_id and embedding. A query is not its own neighbour. Vectors
    that are null, empty, zero or hold null or non-finite components take no
    part, nor do rows without vec_id; only vectors of equal length are compared.
    Rows that repeat vec_id and embedding count once. Of equal vectors the index
    holds one, with the ``count + 1`` smallest vec_ids: no result can name more.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = lambda df: (
        df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .filter(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
        .distinct()
    )
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    held = fine(vectors).withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= count + 1)
    distinct = saved(held.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    shards = -(-distinct.count() // SHARD_ROWS)
    dims = F.size("embedding").alias("dims")
    index = distinct.select(F.pmod(F.xxhash64("embedding"), F.lit(max(1, shards))).cast("int").alias("shard"), dims, "embedding", "ids")
    form = "shard int, dims int, vectors binary, ids binary, ends binary, links binary, levels array<int>"
    index = saved(index.groupBy("shard", "dims").applyInArrow(_indexed, form), "neighbour_graphs")

    asked = saved(fine(queries).withColumn("query_no", F.xxhash64("embedding")), "queries")
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("vec_id", "query_no"), F.lit(blocks)).cast("int")
    asked = asked.select("*", dims, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))).alias("shard"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["shard", "dims", "block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_searcher(count), "query_id long, query_no long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query_no").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
