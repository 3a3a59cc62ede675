"""Audit how filters of a corpus interact when they run one after another.

What a filter removes depends on the filters before it. Which filters a document
fails is one of a few masks, and a mask decides the outcome of every step of
every order. So each mask becomes one large integer with a 64-bit field for
every such outcome; the integers of a part's documents are summed, and the
fields of the sum are the counts. A field counts documents, of which there are
fewer than 2**63, so it never runs over into the next one.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from crashlens.llm.common import hash_pair, once_per_worker, order_id

#: One letter per filter: few words, repeated words, capitals, markup, copies.
FILTERS = "ABCDE"
MIN_WORDS = 50
DISTINCT_PERCENT = 65
CAPITAL_PERCENT = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
FIELD = 8
STATE = ["part", "failed", "good", "toxic"]


@F.arrow_udf(IntegerType())
def _failed(texts: pa.Array) -> pa.Array:
    """The filters that look at one text alone, as bits in the order of ``FILTERS``."""
    out = []
    for text in texts:
        body = text.as_buffer().to_pybytes()
        words = body.split()
        capitals = len(body) - len(body.translate(None, CAPITALS))
        points = len(text.as_py())
        out.append(
            (len(words) < MIN_WORDS)
            | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > CAPITAL_PERCENT * points) << 2
            | (len(body.translate(None, MARKUP)) < len(body)) << 3
        )
    return pa.array(out, pa.int32())


def failures(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Documents counted by ``part``, the mask of filters they fail, and whether they are good or toxic.

    A text that a smaller doc_id holds fails the last filter. Only the digests of
    equal texts meet, after those of one part are counted together.
    """
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(
        order_id(F.col("doc_id")).alias("holder"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        _failed(body).alias("failed"), *(h.alias(n) for h, n in zip(hash_pair(body), ("text_a", "text_b"))),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("holder")).agg(
        *(F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(alias) for name, alias in (("quality", "good"), ("toxic", "toxic")))
    )
    known = rows.join(marks, "holder", "left").fillna(False, ["good", "toxic"])
    same = known.groupBy("holder", "text_a", "text_b", *STATE).agg(F.count("*").alias("rows"))
    same = same.groupBy("text_a", "text_b", *STATE).agg(F.sum("rows").alias("rows"), F.min(F.struct("holder", "rows")).alias("first"))
    first = F.min("first.holder").over(Window.partitionBy("text_a", "text_b"))
    same = same.withColumn("originals", F.when(F.col("first.holder") == first, F.col("first.rows")).otherwise(0))
    both = F.array(
        F.struct(F.col("failed"), F.col("originals").alias("documents")),
        F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), (F.col("rows") - F.col("originals")).alias("documents")),
    )
    return same.select("part", "good", "toxic", F.inline(both)).groupBy(*STATE).agg(F.sum("documents").alias("documents"))


def packed(failed: int, good: bool, toxic: bool, filters: str = FILTERS) -> int:
    """The outcomes of every step of every order for one such document, one field each."""
    own = [name for i, name in enumerate(filters) if failed >> i & 1]
    fields = []
    for order in permutations(filters):
        gone = False
        for name in order:
            fails = name in own
            removed = fails and not gone
            fields.append([not gone and not fails, removed, fails and gone, own == [name], removed and good, removed and toxic])
            gone = gone or fails
    return int.from_bytes(np.array(fields, f"<u{FIELD}").tobytes(), "little")


def unpacked(total: int, filters: str = FILTERS) -> np.ndarray:
    """The counts in the fields of a sum, one row per order and step."""
    steps = len(list(permutations(filters))) * len(filters)
    data = total.to_bytes(steps * len(COUNTS) * FIELD, "little")
    return np.frombuffer(data, f"<u{FIELD}").astype("int64").reshape(steps, len(COUNTS))


def _audited(states: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its few distinct masks."""
    total = 0
    for state in states.to_pylist():
        mask = (state["failed"], state["good"], state["toxic"])
        total += state["documents"] * once_per_worker(("filter outcomes", *mask), lambda: packed(*mask))
    counts = unpacked(total)
    orders = ["".join(order) for order in permutations(FILTERS)]
    letters = np.array([name for order in orders for name in order])
    removed = counts[:, COUNTS.index("removed")]
    share = {name: int(removed[letters == name].sum()) for name in FILTERS}
    return pa.table(
        {
            "part": pa.array([states["part"][0].as_py()] * len(letters), pa.string()),
            "filter_order": np.repeat(orders, len(FILTERS)).tolist(),
            "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders)), pa.int32()),
            **{name: counts[:, i] for i, name in enumerate(COUNTS)},
            "shapley": pa.array([share[name] for name in letters], pa.int64()),
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and lost there.

    ``redundant`` documents fail the step's filter but are gone already,
    ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` are
    the removed ones with these labels, and ``shapley`` is what the filter
    removes over all orders together.

    A null text is empty and a null part is the empty string. Rows that repeat
    both doc_id and text count each, and none of them is a copy of the other.
    Rows without a doc_id come after all others. Labels other than 1, null or
    missing are no label; of repeated labels one 1 is enough. No documents give
    no rows. Other columns play no part.
    """
    counts = ", ".join(f"{name} long" for name in [*COUNTS, "shapley"])
    return failures(docs, labels, part).groupBy("part").applyInArrow(_audited, f"part string, filter_order string, step int, {counts}")
