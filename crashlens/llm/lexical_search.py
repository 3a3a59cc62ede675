"""Rank documents for queries by the words they share, skipping those that cannot win.

Documents are indexed in blocks. A block holds, for every term of the queries,
the documents with it and what it adds to their scores, and for pairs of terms
the documents with both and the largest sum that a pair adds to one of them.

A query first scores the documents that hold one of its strongest terms. The
weaker ones are left out as long as no document could reach the twentieth best
score by them alone. Two terms rarely are at their best in the same document, so
the stored sums of pairs bound such a score more tightly than the best of each
term, and more documents are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import saved

TOP = 20
#: Queries that travel to the tasks at once.
QUERIES_AT_ONCE = 10_000
#: Documents of one block of the index.
BLOCK = 4096
#: Bytes of a term: ASCII letters and digits, and whatever is not ASCII; A-Z count as a-z.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in their order."""
    return (text or "").encode().translate(FOLDED).split()


def term_counts(docs: DataFrame, wanted: list[bytes]) -> DataFrame:
    """Per document with any term: ``doc_id``, ``size`` (its terms) and how often it holds which wanted ones."""
    ids = {term: i for i, term in enumerate(wanted)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = terms(text.as_py())
                if own:
                    held = Counter(map(ids.get, own))
                    held.pop(None, None)
                    rows.append((doc_id, len(own), list(held), list(held.values())))
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>")


class Block:
    """The index of some documents: postings with their impacts, and joint bounds of term pairs."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        lists = batch["terms"]
        size = batch["size"].to_numpy(zero_copy_only=False)
        self.doc_ids = batch["doc_id"].fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
        length = 75 + 25 * size * documents // total
        place = np.repeat(np.arange(len(size)), lists.value_lengths().to_numpy(zero_copy_only=False))
        term, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy()
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[place]))
        order = np.argsort(term, kind="stable")
        self.place, self.impact = place[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        best = np.maximum.reduceat(np.append(self.impact, 0), self.starts[:-1]) if len(weights) else np.zeros(0, int)
        self.best = np.where(np.diff(self.starts) > 0, best, 0)
        self.pairs: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        held = slice(self.starts[term], self.starts[term + 1])
        return self.place[held], self.impact[held]

    def add_pairs(self, wanted: set[tuple[int, int]]) -> None:
        """Store, for each pair of terms, the most that both together add to a document."""
        both = np.zeros(len(self.doc_ids), "int64")
        for first, second in sorted(wanted):
            a, b = self.postings(first), self.postings(second)
            if not len(a[0]) or not len(b[0]):
                joint = 0
            else:
                both[a[0]] = a[1]
                met = both[b[0]]
                joint = int(np.max(np.where(met > 0, met + b[1], 0)))
                both[a[0]] = 0
            self.pairs[first, second] = max(joint, int(self.best[first]), int(self.best[second]))


def pair_up(query: dict[int, int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """The query's terms, weakest first, in pairs of equal repetition; odd ones stay alone."""
    waiting: dict[int, int] = {}
    out: list[tuple[int, ...]] = []
    for term in sorted(query, key=lambda t: (weights[t], t)):
        other = waiting.pop(query[term], None)
        if other is None:
            waiting[query[term]] = term
        else:
            out.append((min(other, term), max(other, term)))
    return out + [(term,) for term in waiting.values()]


def search(block: Block, query: dict[int, int], groups: list[tuple[int, ...]], least: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block that may be among the best ``top`` with a score of at least ``least``, and their scores."""
    bounds = [(query[g[0]] * (block.pairs[g] if len(g) == 2 else int(block.best[g[0]])), g) for g in groups]
    bounds = sorted(b for b in bounds if b[0] > 0)
    weak, reach = 0, 0
    while weak < len(bounds) and reach + bounds[weak][0] < least:
        reach += bounds[weak][0]
        weak += 1
    score = np.zeros(len(block.doc_ids), "int64")
    for _, group in bounds[weak:]:
        for term in group:
            place, impact = block.postings(term)
            score[place] += query[term] * impact
    for bound, group in reversed(bounds[:weak]):
        open_ = (score > 0) & (score + reach >= least)
        for term in group:
            place, impact = block.postings(term)
            score[place] += np.where(open_[place], query[term] * impact, 0)
        reach -= bound
    found = np.flatnonzero(score >= max(least, 1))
    if len(found) > top:
        found = found[np.lexsort((block.doc_ids[found], -score[found]))[:top]]
    return block.doc_ids[found], score[found]


def _best(doc_ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:top]
    return doc_ids[order], scores[order]


def _ranked(counts: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """The best documents of every task for every query."""
    groups = [pair_up(query, weights) for query in queries]
    wanted = {group for own in groups for group in own if len(group) == 2}

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "int64"), np.zeros(0, "int64"))] * len(queries)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = Block(batch.slice(start, BLOCK), weights, documents, total)
                block.add_pairs(wanted)
                for i, query in enumerate(queries):
                    doc_ids, scores = best[i]
                    least = int(scores[-1]) if len(scores) == top else 1
                    found = search(block, query, groups[i], least, top)
                    if len(found[0]):
                        best[i] = _best(np.append(doc_ids, found[0]), np.append(scores, found[1]), top)
        number = np.repeat(np.arange(len(queries)), [len(b[0]) for b in best])
        columns = [np.concatenate([np.zeros(0, "int64"), *(b[i] for b in best)]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), *map(pa.array, columns)], ["query", "doc_id", "score"])

    return counts.mapInArrow(rank, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Per item, its ``top`` documents with the highest score above 0: item_id, rank, doc_id, score.

    A term adds more to the score the rarer it is, the more often the document
    holds it and the shorter the document is; a term that the item repeats counts
    as often. Equal scores go by ascending doc_id, a missing doc_id last.

    Texts that are null or without terms match nothing. Equal items are one, items
    that share an id but not the text are ranked apart. Rows that repeat a doc_id
    are documents of their own. Other columns play no part. Items are searched in
    blocks of ``QUERIES_AT_ONCE``, so only that many are ever sent to all tasks.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    held = items.select("item_id", "text").distinct().toLocalIterator()
    while asked := [row for row, _ in zip(held, range(QUERIES_AT_ONCE))]:
        words = [Counter(terms(row.text)) for row in asked]
        wanted = sorted(set().union(*words))
        ids = {term: i for i, term in enumerate(wanted)}
        counts = saved(term_counts(docs, wanted), "term_counts")
        documents, total = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not documents or not wanted:
            continue
        holders = np.zeros(len(wanted), "int64")
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], "int64")
        queries = [{ids[term]: n for term, n in own.items()} for own in words]
        found = _ranked(counts, queries, weights, documents, total, top)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = found.withColumn("rank", place).filter(F.col("rank") <= top)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], f"query long, item_id {item_type}")
        doc_id = F.nullif("doc_id", F.lit(2**63 - 1))
        out = out.unionByName(best.join(names, "query").select("item_id", "rank", doc_id.alias("doc_id"), "score"))
    return out
